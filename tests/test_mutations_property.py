import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import mutations
from tests import model

KEYS = ["r1", "r2", ""]
FAMS = ["f", "g", "x", None]
QUALS = ["a", "b", None]
VALS = ["1", "2", "", None, "z" * 10]
OPS = ["put", "delete_column", "delete_row", "delete_family", "nope"]
T0 = dt.datetime(2026, 5, 4)

change = st.tuples(
    st.integers(0, 3), st.sampled_from(OPS), st.sampled_from(KEYS), st.sampled_from(FAMS),
    st.lists(st.sampled_from(QUALS), max_size=3), st.lists(st.sampled_from(VALS), max_size=3),
    st.integers(0, 4),
)
cell = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["f", "g"]), st.sampled_from(["a", "b"]),
                 st.integers(0, 3), st.sampled_from(["1", "2", "x"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=12), st.lists(cell, max_size=8, unique_by=lambda c: c[:4]))
def test_apply_matches_model_on_random_logs(spark, changes, cells):
    # Small made-up change logs over two tables; versions collide on purpose.
    muts = []
    for i, (batch, op, key, fam, cols, vals, minutes) in enumerate(changes):
        muts.append({
            "mutation_id": 100 - i, "batch": batch, "ts": T0 + dt.timedelta(minutes=minutes),
            "table_name": "t" if i % 5 else "missing", "op": op, "row_key": key, "family": fam,
            "columns": cols or None, "cell_values": vals or None,
        })
    stored = [("t", r, f, q, v, val) for r, f, q, v, val in cells]
    catalog = {"t": {"f", "g"}}
    want = model.apply(stored, muts, catalog)
    schema = ("mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, "
              "row_key string, family string, columns array<string>, cell_values array<string>")
    mdf = spark.createDataFrame([tuple(m.values()) for m in muts], schema)
    cdf = spark.createDataFrame(stored, "table_name string, row_key string, family string, "
                                        "qualifier string, version bigint, value string")
    cat = spark.createDataFrame([("t", ["f", "g"])], "table_name string, families array<string>")
    got = {tuple(r) for r in mutations.apply(cdf, mdf, cat).collect()}
    assert got == want
    rejected = {(r.mutation_id, r.reason) for r in mutations.rejects(mdf, cat).collect()}
    assert rejected == {(m["mutation_id"], model.reason(m, catalog)) for m in muts
                        if model.reason(m, catalog) is not None}
