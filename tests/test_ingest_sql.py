import pytest

from quarry.plans import ingest

CASES = [
    ("insert_values_raw", ingest.insert_values_raw, ingest.INSERT_VALUES_RAW_SQL),
    ("sequential_keys", ingest.sequential_keys, ingest.SEQUENTIAL_KEYS_SQL),
    ("dump_to_wide", ingest.dump_to_wide, ingest.DUMP_TO_WIDE_SQL),
    ("query_log_latest", ingest.query_log_latest, ingest.QUERY_LOG_LATEST_SQL),
    ("general_log_parse", ingest.general_log_parse, ingest.GENERAL_LOG_PARSE_SQL),
    ("query_log_statement_counts", ingest.query_log_statement_counts, ingest.QUERY_LOG_STATEMENT_COUNTS_SQL),
    ("wide_filter_copy", ingest.wide_filter_copy, ingest.WIDE_FILTER_COPY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, check_sql, request, folder, name, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)


def test_fifth_of_five_fields_is_kept_whole(spark):
    from quarry.operators import ingest

    line = "INSERT INTO IPTABLE VALUES (7,'v',0.1,0.2,0.5610);"
    cells, rejects = ingest.dump_cells(spark.createDataFrame([(line, 0)], "line string, seq bigint"), ["seq"])
    got = {r.qualifier: r.value for r in cells.collect()}
    assert got["tvalues"] == "0.5610);" and rejects.count() == 0
