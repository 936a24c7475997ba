import pytest


def test_delimited_edge_cases(spark):
    from quarry.operators import managed

    lines = ["2,,M,", "3,\\N,F,x", "4,bob", "5,cy,M,40,extra", '6,"a,b",M,1',
             "7,a,M,22.7", "8,a,M, 9", "9,a,M,3000000000", "", "10,a,M,22\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [tuple(r)[1:] for r in managed.parse_delimited(df, managed.USER_SAMPLE_SCHEMA, ["i"]).orderBy("i").collect()]
    assert got == [
        (2, "", "M", None), (3, None, "F", None), (4, "bob", None, None), (5, "cy", "M", 40),
        (6, '"a', 'b"', None), (7, "a", "M", 22), (8, "a", "M", None), (9, "a", "M", None),
        (None, None, None, None), (10, "a", "M", None),
    ]


def test_export_round_trips_through_load(spark, sf001):
    from quarry.operators import managed
    from quarry.sources.tables import read_table

    rows = read_table(spark, sf001, "user_sample")
    lines, refused = managed.export_lines(rows)
    back = managed.parse_delimited(lines, managed.USER_SAMPLE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, rows.exceptAll(refused).collect()), key=repr)


def test_missing_tables_and_bad_names(spark):
    from pyspark.errors import AnalysisException

    from quarry.operators import managed
    from quarry.workspace import new_workspace

    ws = new_workspace(spark, "refusals")
    with pytest.raises(AnalysisException):
        managed.describe(spark, ws.database, "no_such_table")
    assert managed.drop_table(spark, ws.database, "no_such_table") is False
    assert managed.create_table(spark, ws.database, "t", managed.USER_SAMPLE_SCHEMA) is True
    assert managed.create_table(spark, ws.database, "t", managed.USER_SAMPLE_SCHEMA) is False
    for bad in ["t; DROP TABLE t", "a b", "", "1abc", "t`x"]:
        with pytest.raises(ValueError):
            managed.describe(spark, ws.database, bad)
    assert managed.drop_table(spark, ws.database, "t") is True
    assert managed.list_tables(spark, ws.database).count() == 0
