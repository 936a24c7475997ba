"""The stream of query-log files keeps good rows and unreadable statements once each."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import ingest
from quarry.sources.tables import read_table
from quarry.streaming import jobs
from quarry.workspace import new_workspace


def test_stream_keeps_unreadable_statements_once(spark, sf001):
    ws = new_workspace(spark, "asidetest")
    log = read_table(spark, sf001, "general_log").where("line LIKE '%his_agent_status%'").limit(20)
    # Made-up damage: the statements of one copy of the log lose what closes them.
    cut = log.withColumn("line", F.regexp_replace("line", r"\).*$", "")).withColumn("source_file", F.lit("cut"))
    for k in range(2):  # the same files are shipped twice
        log.union(cut).coalesce(1).write.parquet(ws.path("landing", str(k)))
        lines = jobs.read_landing(spark, ws.path("landing"), jobs.GENERAL_LOG_SCHEMA)
        jobs.run_agent_status_ingest(lines, ws.database, ws.path("checkpoint"))
    shipped = spark.read.parquet(ws.path("landing", "0"))
    rows, aside = ingest.agent_status_rows(ingest.log_entries(shipped)[0])
    assert aside.count() > 0 and rows.count() > 0
    for table, want in (("agent_status", rows), ("agent_status_set_aside", aside)):
        got = jobs.stored_table(spark, ws.database, table)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_only_a_missing_result_counts_as_empty(spark, tmp_path):
    assert jobs.latest_updates(spark, str(tmp_path), ["word"], ["n"], "word string, n bigint").count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        jobs.latest_updates(spark, "nosuchscheme://out", ["word"], ["n"], "word string, n bigint")
