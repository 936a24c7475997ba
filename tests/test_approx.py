import pytest

from quarry.plans import logs


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_approx_words_within_bounds(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {r.word: r.n for r in logs.word_frequency(spark, source).collect()}
    total = sum(exact.values())
    est = logs.approx_distinct_words(spark, source).first().words_est
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    top = logs.approx_top_words(spark, source, 20).collect()
    assert len(top) <= 20 and len({r.word for r in top}) == len(top)
    for r in top:
        assert abs(r.n_est - exact.get(r.word, 0)) <= 0.001 * total
    ranked = sorted(exact.items(), key=lambda e: -e[1])[:20]
    got = {r.word for r in top}
    for word, n in ranked:
        # a word tied with others across the k-th place may be left out
        if n >= 0.01 * total and sum(1 for m in exact.values() if m >= n) <= 20:
            assert word in got
