"""Each stage of the corpus pipeline on small made-up rows with clashing columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id bigint, text string, source string, n_chars bigint, score int, removed_chars int, copies int, "
           "node int, dropped int, row int, component_id int, n_hit int, size int")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(25))
    texts = ["\n".join(line() for _ in range(4)) for _ in range(6)]
    shared, other = "\n".join(line() for _ in range(2)), line()
    rows = [(1, f"{texts[0]}\n{shared}"), (2, f"{texts[1]}\n{shared}"), (3, texts[2]), (4, texts[2]), (5, f"{texts[2]} {other.split()[0]}")]
    rows += [(6, None), (7, ""), (8, texts[3]), (8, texts[3])]
    return spark.createDataFrame([(i, t, None if i == 3 else "web", len(t or ""), *range(9)) for i, t in rows], COLUMNS)


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_stages_keep_clean_documents_and_all_columns(spark, docs, odd):
    every = [1, 2, 3, 4, 5, 6, 7, 8, 8]
    want = {
        "toxicity": every, "line_dedup": every, "near_duplicates": [1, 2, 3, 6, 7, 8, 8], "benchmark_decontamination": every,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns and _ids(out) == want[name], name
        assert all(r.score == 0 and r.removed_chars == 1 and r.copies == 2 for r in out.collect()), name
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_passages_are_cut_from_later_documents(spark, docs, odd):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.cut_passages(spark, docs, odd).collect()}
    assert after[2].text == "\n".join(before[2].split("\n")[:4]) and after[2].n_chars == len(after[2].text)
    assert all(after[i].text == before[i] for i in (1, 3, 4, 5, 6, 7, 8))


def test_benchmark_items_leave(spark, docs, odd):
    item = spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 150").select("text").first()[0]
    rows = spark.createDataFrame([(1, f"Before. {item} After."), (2, "clean")], "doc_id bigint, text string")
    assert _ids(corpus_pipeline.drop_benchmark_leaks(spark, rows, odd)) == [2]


def test_mix_says_how_often_to_repeat(spark, docs, odd):
    out = corpus_pipeline.mix_sources(spark, docs, odd)
    assert out.columns == [*[c for c in docs.columns if c != "copies"], "copies"]
    assert set(_ids(out)) <= {1, 2, 3, 4, 5, 8} and all(1 <= r.copies <= 2 for r in out.collect())
