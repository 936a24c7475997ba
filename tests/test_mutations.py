import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import mutations
from quarry.sources.tables import read_table
from tests import model


def _load(source):
    cells = [tuple(r.values()) for r in pq.read_table(f"{source}/cells.parquet").select(
        ["table_name", "row_key", "family", "qualifier", "version", "value"]).to_pylist()]
    muts = pq.read_table(f"{source}/mutations.parquet").to_pylist()
    cat = {r["table_name"]: set(r["families"] or []) for r in pq.read_table(
        f"{source}/wide_tables.parquet").to_pylist()}
    return cells, muts, cat


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_match_model(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, muts, cat = _load(source)
    want = sorted((m["mutation_id"], m["batch"], model.reason(m, cat)) for m in muts
                  if model.reason(m, cat) is not None)
    got = mutations.rejects(read_table(spark, source, "mutations"), read_table(spark, source, "wide_tables"))
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("ops", [None, ["put"], ["delete_column"], ["delete_row"]])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_apply_matches_one_at_a_time_model(spark, request, folder, ops):
    source = request.getfixturevalue(folder)
    cells, muts, cat = _load(source)
    if ops:
        muts = [m for m in muts if m["op"] in ops]
    want = model.apply(cells, muts, cat)
    mdf = read_table(spark, source, "mutations")
    if ops:
        mdf = mdf.where(F.col("op").isin(ops))
    got = mutations.apply(read_table(spark, source, "cells"), mdf, read_table(spark, source, "wide_tables"))
    got_rows = {tuple(r) for r in got.collect()}
    assert got.count() == len(got_rows)
    assert got_rows == want


def test_put_delete_put_keeps_second_put(spark):
    import datetime as dt

    catalog = spark.createDataFrame([("t", ["f"])], "table_name string, families array<string>")
    cells = spark.createDataFrame([], "table_name string, row_key string, family string, "
                                  "qualifier string, version bigint, value string")
    schema = ("mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, "
              "row_key string, family string, columns array<string>, cell_values array<string>")
    t0 = dt.datetime(2026, 5, 4, 0, 0, 0)
    rows = [
        (1, 0, t0, "t", "put", "r", "f", ["a"], ["1"]),
        (2, 0, t0, "t", "delete_column", "r", "f", ["a"], None),
        # an older timestamp than the first put: still visible, deletes do not mask it
        (3, 1, t0 - dt.timedelta(hours=1), "t", "put", "r", "f", ["a"], ["2"]),
        (4, 1, t0, "t", "put", "r", "f", ["b", "c"], ["x", None]),
    ]
    muts = spark.createDataFrame(rows, schema)
    out = mutations.apply(cells, muts, catalog).collect()
    assert [(r.qualifier, r.value) for r in out] == [("a", "2")]
    rej = mutations.rejects(muts, catalog).collect()
    assert [(r.mutation_id, r.reason) for r in rej] == [(4, "bad_columns")]
