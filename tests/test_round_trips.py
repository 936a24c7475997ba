from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import ingest, managed

TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(list("ab ,'\\\"\r\n\tNULé%_()")), max_size=8),
    st.just("\\N"),
)
ROW = st.tuples(
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=12))
def test_export_then_load_gives_back_every_written_row(spark, rows):
    df = spark.createDataFrame(rows, managed.USER_SAMPLE_SCHEMA)
    lines, refused = managed.export_lines(df)
    back = managed.parse_delimited(lines, managed.USER_SAMPLE_SCHEMA)
    kept = df.exceptAll(refused)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)
    bad = [r for r in rows if any(isinstance(v, str) and ("," in v or "\n" in v or "\r" in v or v == "\\N")
                                  for v in r)]
    assert refused.count() == len(bad)


def _sql_literal(v):
    if v is None:
        return "NULL"
    return "'" + v.replace("\\", "\\\\").replace("'", "''") + "'"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=4), min_size=1, max_size=3))
def test_rendered_inserts_parse_back(spark, tuples):
    body = ",".join("(" + ",".join(_sql_literal(v) for v in t) + ")" for t in tuples)
    line = f"INSERT INTO `t1` VALUES {body};"
    dump = spark.createDataFrame([("d", 1, line)], "dump_file string, line_no bigint, line string")
    values, aside = ingest.insert_values_typed(dump)
    assert aside.count() == 0
    got = {}
    for r in values.collect():
        assert r.table_name == "t1"
        got.setdefault(r.tuple_no, {})[r.pos] = (r.value, r.quoted)
    want = {i: {j: (v, v is not None) for j, v in enumerate(t)} for i, t in enumerate(tuples)}
    assert got == want
