import pyarrow.parquet as pq
import pytest

from quarry.plans import layout


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (layout.key_range_buckets, layout.KEY_RANGE_BUCKETS_SQL),
    (layout.hex_range_buckets, layout.HEX_RANGE_BUCKETS_SQL),
], ids=["key_range_buckets", "hex_range_buckets"])
def test_matches_reference_sql(spark, check_sql, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)


def test_default_bounds_examples(spark):
    from pyspark.sql import functions as F

    from quarry.operators import layout as lay

    keys = spark.createDataFrame([("t", k) for k in ["0", "19", "66804_000001", "9", "a", "10"]],
                                 "table_name string, row_key string")
    cat = spark.createDataFrame([("t", None)], "table_name string, split_keys array<string>")
    got = dict(lay.with_bucket(keys, lay.split_key_bounds(cat)).select("row_key", "bucket").collect())
    assert got == {"0": 0, "19": 0, "66804_000001": 5, "9": 8, "a": 9, "10": 0}
    hexcat = spark.createDataFrame([("t", "0", "ff", 4)],
                                   "table_name string, hex_start string, hex_end string, hex_regions int")
    bounds = lay.hex_bounds(hexcat).first().bounds
    assert bounds == ["000000000000003f", "000000000000007e", "00000000000000bd"]
    big = spark.createDataFrame([("t", "0000000000000000", "ffffffffffffffff", 16)],
                                "table_name string, hex_start string, hex_end string, hex_regions int")
    b16 = lay.hex_bounds(big).first().bounds
    assert b16[0] == "0fffffffffffffff" and b16[-1] == "effffffffffffff1" and len(b16) == 15


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("k", [10, 3])
def test_balanced_split_keys(spark, request, folder, k):
    sf001 = request.getfixturevalue(folder)
    rows = layout.balanced_split_keys(spark, sf001, k).collect()
    keys = {}
    for r in pq.read_table(f"{sf001}/cells.parquet").to_pylist():
        keys.setdefault(r["table_name"], set()).add(r["row_key"])
    for table, ks in keys.items():
        mine = sorted((r for r in rows if r.table_name == table), key=lambda r: r.bucket)
        n = len(ks)
        assert sum(r.row_keys for r in mine) == n
        assert len(mine) <= k
        for r in mine:
            assert abs(r.row_keys - n / k) <= 0.02 * n + 1
        bounds = [r.upper for r in mine[:-1]]
        assert bounds == sorted(bounds, key=lambda s: s.encode()) and set(bounds) <= ks


def test_presplit_keeps_every_cell(spark, sf001):
    out = layout.wide_presplit(spark, sf001)
    got = sorted(tuple(r)[:6] for r in out.collect())
    cat = {t["table_name"] for t in pq.read_table(f"{sf001}/wide_tables.parquet").to_pylist()
           if (t["hex_start"] and t["hex_end"] and t["hex_regions"]) or t["split_keys"]}
    want = sorted((r["table_name"], r["row_key"], r["family"], r["qualifier"], r["version"], r["value"])
                  for r in pq.read_table(f"{sf001}/cells.parquet").to_pylist() if r["table_name"] in cat)
    assert got == want
    assert out.where("bucket is null").count() == 0


def test_key_range_reads_only_its_buckets(spark, sf001):
    import contextlib
    import io

    from pyspark.sql import functions as F

    from quarry.operators import layout as lay
    from quarry.plans.widestore import open_store
    from quarry.sources.tables import read_table

    store = open_store(spark, sf001, "rangeprune")
    catalog = read_table(spark, sf001, "wide_tables")
    bounds = lay.presplit_bounds(catalog)
    tables = sorted(r.table_name for r in bounds.select("table_name").collect())
    store.replace(lay.with_bucket(store.cells(tables), bounds), tables, buckets=True)
    for table, start, stop in [("agent_status", "A", "agent1"), ("metrics_hex", "3", "9"), ("user_profile", "00", "80")]:
        got = store.key_range(table, start, stop)
        want = read_table(spark, sf001, "cells").where(
            (F.col("table_name") == table) & (F.col("row_key") >= start) & (F.col("row_key") < stop)
        ).select("table_name", "row_key", "family", "qualifier", "version", "value")
        assert sorted(map(tuple, got.drop("bucket").collect())) == sorted(map(tuple, want.collect()))
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            got.explain("formatted")
        assert "PartitionFilters" in out.getvalue() and "bucket" in out.getvalue()
    assert store.bounds("metrics_hex")[0] == "0fffffffffffffff"


def test_lookup_on_presplit_table(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.operators import layout as lay
    from quarry.plans.widestore import open_store
    from quarry.sources.tables import read_table

    store = open_store(spark, sf001, "lookup")
    catalog = read_table(spark, sf001, "wide_tables")
    bounds = lay.presplit_bounds(catalog)
    tables = sorted(r.table_name for r in bounds.select("table_name").collect())
    store.replace(lay.with_bucket(store.cells(tables), bounds), tables, buckets=True)
    cells = read_table(spark, sf001, "cells").where(F.col("table_name") == "agent_status")
    some = [r.row_key for r in cells.select("row_key").distinct().orderBy("row_key").limit(3).collect()]
    keys = spark.createDataFrame([(k,) for k in some + ["no-such-key", "AGENT01"]], "row_key string")
    got = store.lookup("agent_status", keys).drop("bucket")
    want = cells.where(F.col("row_key").isin(some)).select(
        "table_name", "row_key", "family", "qualifier", "version", "value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        store.lookup("agent_status", keys).explain("formatted")
    assert any("PartitionFilters" in line and "bucket" in line and (" IN " in line or " = " in line)
               for line in out.getvalue().splitlines())
