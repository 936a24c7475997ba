import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import ordering, text
from quarry.sources.tables import collection_lines, text_lines


def test_tokens_follow_single_space_split(spark):
    lines = ["a  b", " a", "a  ", "", "   ", "a\tb", "x\r", "INFO  [t] c: m"]
    df = collection_lines(spark, lines).withColumn("line_id", F.monotonically_increasing_id())
    got = {}
    for r in text.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    ids = [r.line_id for r in df.orderBy("line_id").collect()]
    tokens = [[t for _, t in sorted(got.get(i, []))] for i in ids]
    assert tokens == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x\r"], ["INFO", "", "[t]", "c:", "m"]]


def test_contains_is_case_sensitive_and_literal(spark):
    df = collection_lines(spark, ["info", "INFORMATION", "a.b", "axb", "%_"])
    assert [r.line for r in text.filter_contains(df, "INFO").collect()] == ["INFORMATION"]
    assert [r.line for r in text.filter_contains(df, "a.b").collect()] == ["a.b"]
    assert text.filter_contains(df, "").count() == 5


def test_like_has_no_escape_character(spark):
    df = collection_lines(spark, ["a\\b", "ab", "a_b", "a%b", "ERROR MySQL", "MySQL ERROR"])
    assert [r.line for r in text.filter_like_all(df, ["a\\b"]).collect()] == ["a\\b"]
    assert sorted(r.line for r in text.filter_like_all(df, ["a_b"]).collect()) == ["a%b", "a\\b", "a_b"]
    assert [r.line for r in text.filter_like_all(df, ["%ERROR%", "%MySQL"]).collect()] == ["ERROR MySQL"]
    assert text.filter_like_all(df, []).count() == 6


def test_text_files_split_on_every_line_end(spark):
    folder = tempfile.mkdtemp(prefix="quarry-text-")
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(b"a\r\nb\rc\n\nd\n")
    lines = [r.line for r in text_lines(spark, folder).orderBy("block_start", "seq").collect()]
    assert lines == ["a", "b", "c", "", "d"]


def test_block_positions_do_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 3}", i * 7 + (i % 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "file string, n bigint")
    want = {(f, n): i for i, (f, n) in enumerate(sorted(rows))}
    for parts, block in [(1, 64), (7, 64), (13, 1 << 20)]:
        got = ordering.block_positions(df.repartition(parts), ["file"], "n", block)
        assert {(r.file, r.n): r.pos for r in got.collect()} == want


def test_global_positions_follow_byte_order(spark):
    keys = ["b", "a", "10", "2", "é", "Z", "a0", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r.k: r.pos for r in ordering.global_positions(df, ["k"], partitions=4).collect()}
    assert [k for k, _ in sorted(got.items(), key=lambda e: e[1])] == sorted(keys, key=lambda s: s.encode())


def test_ranks_share_ties(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1), ("e", 1)], "word string, n bigint")
    got = {r.word: r.rank for r in text.with_rank(counts).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}
    top = {r.word for r in text.top_k(counts, 3).collect()}
    assert top == {"a", "b", "c"}
    assert {r.word for r in text.top_k(counts, 4).collect()} == {"a", "b", "c", "d", "e"}
