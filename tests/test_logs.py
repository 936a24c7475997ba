import pytest

from quarry.operators import text
from quarry.plans import logs

CASES = [
    ("word_frequency", logs.word_frequency, logs.WORD_FREQUENCY_SQL),
    ("top_k_words", logs.top_k_words, logs.TOP_K_WORDS_SQL),
    ("distinct_word_count", logs.distinct_word_count, logs.DISTINCT_WORD_COUNT_SQL),
    ("tokenize_lines", logs.tokenize_lines, logs.TOKENIZE_LINES_SQL),
    ("log_line_count", logs.log_line_count, logs.LOG_LINE_COUNT_SQL),
    ("log_triage", logs.log_triage, logs.LOG_TRIAGE_SQL),
    ("filter_contains", logs.filter_contains, logs.FILTER_CONTAINS_SQL),
    ("filter_like_all", logs.filter_like_all, logs.FILTER_LIKE_ALL_SQL),
    ("log_parse_header", logs.log_parse_header, logs.LOG_PARSE_HEADER_SQL),
    ("late_log_lines", logs.late_log_lines, logs.LATE_LOG_LINES_SQL),
    ("log_level_counts", logs.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL),
    ("log_word_index", logs.log_word_index, logs.LOG_WORD_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, check_sql, request, folder, name, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)


def test_word_frequency_report_totals(spark, sf001):
    import pyarrow.parquet as pq

    report = logs.word_frequency_report(spark, sf001)
    ranked = report.ranked.collect()
    total = report.summary.first()
    assert total.lines == pq.read_metadata(f"{sf001}/server_log.parquet").num_rows
    assert total.distinct_words == len(ranked)
    assert total.tokens == sum(r.n for r in ranked)
    order = [(-r.n, r.word) for r in ranked]
    assert order == sorted(order)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_line_is_a_header_or_set_aside(spark, request, folder):
    source = request.getfixturevalue(folder)
    headers = {r.line_id for r in logs.log_parse_header(spark, source).collect()}
    rejects = {r.line_id: r.reason for r in logs.log_header_rejects(spark, source).collect()}
    import pyarrow.parquet as pq

    ids = set(pq.read_table(f"{source}/server_log.parquet", columns=["line_id"]).column(0).to_pylist())
    assert headers.isdisjoint(rejects) and headers | set(rejects) == ids
    assert set(rejects.values()) <= {"blank", "whitespace_only", "continuation", "bad_timestamp", "not_a_header"}


def test_triage_lines_match_counts(spark, sf001):
    counts = logs.log_triage(spark, sf001).first()
    lines = logs.log_triage_lines(spark, sf001).collect()
    assert len(lines) == counts.mysql_error_lines
    assert all("ERROR" in r.line and "MySQL" in r.line for r in lines)


def test_words_are_found_from_the_stored_index(spark, sf001, monkeypatch):
    monkeypatch.setattr(text, "POSTING_BLOCK", 7)
    index = spark.table(logs.index_log_words(spark, sf001))
    lines = spark.read.parquet(f"{sf001}/server_log.parquet").select("line_id", "line").collect()
    for word in ("INFO", "info", "no such word"):
        want = sorted(r.line_id for r in lines if word in r.line.split(" "))
        assert sorted(r.line_id for r in text.lines_with_word(index, word).collect()) == want
    lists = text.word_files(index).where("word = 'INFO'").collect()
    assert any(len(r.line_ids) > 7 for r in lists) and all(r.line_ids == sorted(set(r.line_ids)) for r in lists)
