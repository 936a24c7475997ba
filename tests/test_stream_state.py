"""Streams keep their state in few stores, and statements are parsed once."""

import os

import pytest

from quarry.operators import ingest
from quarry.sources.tables import read_table
from quarry.streaming import jobs


@pytest.mark.parametrize("run", [jobs.run_log_level_windows, jobs.run_word_frequency, jobs.run_error_alerts])
def test_one_state_store_per_core_at_most(spark, sf001, tmp_path, run):
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    read_table(spark, sf001, "server_log").limit(50).write.parquet(str(tmp_path / "landing"))
    lines = jobs.read_landing(spark, str(tmp_path / "landing"), jobs.SERVER_LOG_SCHEMA)
    spark.conf.set(key, str(cores + 3))
    try:
        run(lines, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(key) == str(cores + 3)
    finally:
        spark.conf.set(key, before)
    stores = [d for d in os.listdir(tmp_path / "checkpoint" / "state" / "0") if d.isdigit()]
    assert 1 <= len(stores) <= cores


def test_word_counts_are_not_kept_in_memory(spark, sf001, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    read_table(spark, sf001, "server_log").limit(50).write.parquet(str(tmp_path / "landing"))
    lines = jobs.read_landing(spark, str(tmp_path / "landing"), jobs.SERVER_LOG_SCHEMA)
    jobs.run_word_frequency(lines, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.conf.get(key) == before
    kinds = {f.suffix for f in (tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*/*") if not f.name.startswith(".")}
    assert kinds & {".zip", ".changelog"} and ".delta" not in kinds  # RocksDB's files, not those of stores in memory


def test_filters_do_not_parse_statements_again(spark, sf001):
    entries, _ = ingest.log_entries(read_table(spark, sf001, "general_log"))
    for part in ingest.agent_status_rows(entries):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert "regexp_extract_all" in plan
        assert not [x for x in plan.splitlines() if "Filter" in x and "regexp_extract_all" in x]
