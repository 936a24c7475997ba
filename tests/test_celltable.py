"""Cells in partitioned Parquet: merges, single upserts, agents and exports."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import celltable, ingest
from quarry.plans import celltables
from quarry.sources.tables import read_table
from tests import ref_parsers
from tests.model import epoch_ms

CELLS = "table_name string, row_key string, family string, qualifier string, version bigint, value string"


@pytest.mark.parametrize("job,sql", [
    (celltables.wide_set_cells, celltables.WIDE_SET_CELLS_SQL), (celltables.wide_export_rows, celltables.WIDE_EXPORT_ROWS_SQL),
], ids=["wide_set_cells", "wide_export_rows"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, check_sql, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)


def _files(folder):
    return {f: os.stat(f).st_ino for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_merge_rewrites_only_the_buckets_of_changed_keys(spark, tmp_path):
    folder = str(tmp_path / "cells")
    cells = [("t", f"r{i}", f, "q", 1, "old") for i in range(40) for f in "fg"]
    celltable.write_cells(spark.createDataFrame(cells, CELLS), folder)
    before = _files(folder)
    new = [("t", "r3", "f", "q", 1, "new", 2), ("t", "r3", "f", "q", 1, "first", 1), ("t", "r3", "f", "", 5, "", 1)]
    writes = spark.createDataFrame(new, CELLS + ", place int")
    for _ in range(2):  # a repeated merge changes nothing
        celltable.merge_cells(spark, folder, writes, ["place"])
        got = {tuple(r) for r in celltable.read_cells(spark, folder).collect()}
        assert got == (set(cells) - {("t", "r3", "f", "q", 1, "old")}) | {new[0][:6], new[2][:6]}
    kept = {f for f in _files(folder) if f in before}
    changed = {os.path.dirname(f) for f in before if f not in kept}
    assert len(changed) == 1 and "family=f" in changed.pop()
    celltable.merge_cells(spark, folder, writes.limit(0), ["place"])
    assert kept <= set(_files(folder))


def test_positions_are_refused_one_by_one(spark):
    schema = ("mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, row_key string, "
              "family string, columns array<string>, cell_values array<string>")
    rows = [
        (1, "t", "r", "f", ["a", None, "c", "d", "e"], ["1", "2", None, "x" * 500_001]), (2, "t", "", "f", ["a"], ["1"]),
        (3, "t", "r", "z", ["a"], ["1"]), (4, "u", "r", "f", None, ["1"]), (5, "t", "r", "f", None, None), (6, "t", "r", None, ["a"], ["1"]),
    ]
    changes = spark.createDataFrame([(i, 0, None, t, "put", r, f, c, v) for i, t, r, f, c, v in rows], schema)
    changes = changes.withColumn("ts", F.lit("2026-05-04 00:00:00").cast("timestamp_ntz"))
    catalog = spark.createDataFrame([("t", ["f"])], "table_name string, families array<string>")
    writes, refused = celltable.single_upserts(changes, catalog)
    assert [(r.mutation_id, r.qualifier, r.value) for r in writes.collect()] == [(1, "a", "1")]
    assert sorted(tuple(r) for r in refused.collect()) == [
        (1, 1, "no_column"), (1, 2, "no_value"), (1, 3, "value_too_large"), (1, 4, "no_value"), (2, 0, "bad_row_key"),
        (3, 0, "unknown_family"), (4, 0, "unknown_table"), (6, 0, "unknown_family"),
    ]


def test_exported_keys_split_at_the_first_colon(spark):
    cells = [("t", "r", "f", "a:b", 1, "1"), ("t", "r", "g", "a:b", 1, "2"), ("t", "r", "g", "", 1, "null"), ("t", "r", "x:y", "a", 1, "3")]
    records, aside = celltable.export_rows(spark.createDataFrame(cells, CELLS))
    assert records.first()["columns"] == {"f:a:b": "1", "g:a:b": "2", "g:": "null"}
    assert [r.family for r in aside.collect()] == ["x:y"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_agent_reports_as_wide_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{source}/general_log.parquet").select("source_file", "byte_offset", "line")
    entries = ref_parsers.log_entries([r.asDict() for r in log.collect()])
    want = {
        (r.row_key, r.family, r.qualifier, r.version): r.value
        for r in spark.read.parquet(f"{source}/cells.parquet").where("table_name = 'agent_status'").collect()
    }
    reports = sorted(ref_parsers.agent_values(entries), key=lambda r: (r[0].encode(), *r[1:3]))
    for _, _, _, time, values in reports:
        for family, columns in ingest.AGENT_WIDE_FAMILIES.items():
            if values.get("agentname") and all(values.get(c) is not None for c in columns):
                for c in columns:
                    want[values["agentname"], family, c, epoch_ms(time)] = values[c]
    got = celltables.agent_status_to_wide(spark, source)
    assert got.columns == ["row_key", "family", "qualifier", "version", "value"]
    assert {tuple(r)[:4]: r.value for r in got.collect()} == want and got.count() == len(want)


def test_logged_reports_are_parsed_once(spark, sf001):
    entries = ingest.log_entries(read_table(spark, sf001, "general_log"))[0]
    for result in ingest.agent_status_puts(entries):
        assert "FileScan" not in result._jdf.queryExecution().sparkPlan().toString()
