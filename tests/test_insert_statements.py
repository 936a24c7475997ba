"""INSERT statements that give rows, and those set aside, with the reason."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.wide import lower_each
from quarry.operators import ingest
from quarry.operators.wide import parse_datetime, parse_double

READ = {
    "INSERT INTO t VALUES (1,'a,b',NULL);": [[("1", False), ("a,b", True), (None, False)]],
    "insert into `db`.`t` (a, b) values (NOW(), CONCAT('x,(', UPPER('y')));": [[("NOW()", False), ("CONCAT('x,(', UPPER('y'))", False)]],
    "INSERT INTO t VALUES (1),(2) ON DUPLICATE KEY UPDATE a=VALUES(a), b='(9)';": [[("1", False)], [("2", False)]],
    "INSERT INTO t VALUES ('a') /* (3) */; -- (4)": [[("a", True)]],
    "INSERT INTO t VALUES (\t'a' ,\n'b\\\nc','it''s')": [[("a", True), ("b\nc", True), ("it's", True)]],
    "INSERT INTO t VALUES (,'')": [[("", False), ("", True)]],
}
SET_ASIDE = {
    "INSERT INTO t VALUES (1,'open);": "unclosed_quote_or_bracket",
    "INSERT INTO t VALUES (1": "unclosed_quote_or_bracket",
    "INSERT INTO t SELECT 1": "not_an_insert",
    "INSERT INTO t VALUES (1) and more": "unreadable_after_values",
    "INSERT INTO t VALUES (1),(2": "unreadable_after_values",
}


def test_each_statement_gives_rows_or_a_reason(spark):
    texts = [*READ, *SET_ASIDE]
    dump = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "dump_file string, line_no bigint, line string")
    rows, aside = ingest.insert_values_typed(dump)
    got = {}
    for r in rows.orderBy("line_no", "tuple_no", "pos").collect():
        tuples = got.setdefault(texts[r.line_no], [])
        if r.pos == 0:
            tuples.append([])
        tuples[-1].append((r.value, r.quoted))
    assert got == READ
    assert {texts[r.line_no]: r.reason for r in aside.collect()} == SET_ASIDE


@pytest.mark.parametrize("text,number", [(".5", 0.5), ("5.", 5.0), ("-1.5e3", -1500.0), ("1e", None), (".", None), ("", None)])
def test_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "x string").select(parse_double(F.col("x"))).first()[0] == number


def test_seconds_and_letters(spark):
    x = F.col("x")
    times = spark.createDataFrame([("2026-05-04 01:02:59",), ("2026-05-04 01:02:60",)], "x string").select(parse_datetime(x)).collect()
    assert times[0][0].second == 59 and times[1][0] is None
    lower = spark.createDataFrame([("ΑΣ",), ("İx",)], "x string").select(lower_each(x)).collect()
    assert [r[0] for r in lower] == ["ασ", "ix"]
