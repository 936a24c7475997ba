"""Operators over text lines: tokens, word counts, ranks and literal filters.

Inputs are DataFrames with a ``line`` column (and usually ``line_id``). Everything is a
built-in expression, so scans, splits and partial aggregation run in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import like_no_escape, tokens


def tokenize(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token: ``line_id, pos, token`` (``pos`` 0-based)."""
    return lines.select(
        F.col(id_col).alias(id_col),
        F.posexplode(tokens(line_col)).alias("pos", "token"),
    )


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every token occurrence as a ``word`` row."""
    return lines.select(F.explode(tokens(line_col)).alias("word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: occurrences of each distinct token (partial, then final aggregate)."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_ranks(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """``n, rank`` for every distinct count: rank = 1 + keys with a larger count.

    The table has one row per distinct count, and at most sqrt(2 * total) distinct
    counts can exist, so the single ordered window here stays small however many
    keys there are. It is joined back on ``n`` instead of ranking the keys globally.
    """
    per_n = counts.groupBy(n_col).agg(F.count(F.lit(1)).alias("keys"))
    above = F.sum("keys").over(
        Window.orderBy(F.desc(n_col)).rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_n.select(n_col, (F.coalesce(above, F.lit(0)) + 1).cast("bigint").alias("rank"))


def with_rank(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """Add ``rank`` (1 + number of keys with a larger ``n``) without a global sort."""
    return counts.join(count_ranks(counts, n_col), n_col)


def ranked_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n, rank`` ordered by ``n`` descending, then word."""
    ranked = with_rank(word_counts(lines, line_col))
    return ranked.select("word", "n", "rank").orderBy(F.desc("n"), F.asc("word"))


def top_k(counts: DataFrame, k: int, n_col: str = "n") -> DataFrame:
    """Keys with rank <= k; ties at the boundary are all kept."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranks = count_ranks(counts, n_col).where(F.col("rank") <= k)
    # At most k distinct counts survive, so this side is small by construction.
    return counts.join(F.broadcast(ranks), n_col)


def filter_contains(lines: DataFrame, needle: str | None, line_col: str = "line") -> DataFrame:
    """Rows whose line holds ``needle`` as an exact, case-sensitive substring.

    An empty or missing needle keeps every row. ``contains`` is pushed to the
    Parquet scan as a string filter.
    """
    if not needle:
        return lines
    return lines.where(F.col(line_col).contains(needle))


def filter_like_all(
    lines: DataFrame, patterns: Sequence[str] | None, line_col: str = "line"
) -> DataFrame:
    """Rows whose whole line matches every LIKE pattern (``%``, ``_``; no escape)."""
    condition = F.lit(True)
    for pattern in patterns or []:
        condition = condition & like_no_escape(F.col(line_col), pattern)
    return lines.where(condition)


def line_stats(lines: DataFrame) -> DataFrame:
    """``lines, hosts, files``: all rows, distinct hosts, distinct (host, path).

    Grouping by (host, path) first shrinks the data to one row per file before the
    final single-row aggregate.
    """
    per_file = lines.groupBy("host", "path").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.count_distinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("files"),
    )


def triage_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``error_lines, mysql_error_lines`` in one pass over the log."""
    line = F.col(line_col)
    error = line.contains("ERROR")
    return lines.agg(
        F.count_if(error).alias("error_lines"),
        F.count_if(error & line.contains("MySQL")).alias("mysql_error_lines"),
    )


def triage_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines holding both ``ERROR`` and ``MySQL`` (both filters reach the scan)."""
    return lines.where(F.col(line_col).contains("ERROR") & F.col(line_col).contains("MySQL"))


def distinct_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``words``: exact number of distinct tokens."""
    return words(lines, line_col).agg(F.count_distinct("word").alias("words"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, line_col: str = "line") -> DataFrame:
    """``words_est``: HyperLogLog++ estimate of distinct tokens (relative std ``rsd``)."""
    return words(lines, line_col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_est")
    )


def approx_top_words(
    lines: DataFrame, k: int = 20, max_items_tracked: int = 10000, line_col: str = "line"
) -> DataFrame:
    """``word, n_est``: the k heaviest tokens from a mergeable frequent-items sketch.

    Each task builds a sketch of at most ``max_items_tracked`` items and the sketches are
    merged, so memory stays bounded whatever the vocabulary. The count error is below
    about 3.5 / (0.75 * map size) of all tokens.
    """
    top = words(lines, line_col).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("n_est")
    )


# Line ids of one stored posting list lie in a range of this size, so that no list of a frequent
# word grows with the log.
POSTING_BLOCK = 1 << 20


def word_postings(log: DataFrame) -> DataFrame:
    """Where each word stands: ``word, host, path, block, line_ids, occurrences``.

    ``log`` has ``host, path, line_id, line``. A word's lines in one file come as one ascending list
    per block of line ids. The empty token is no word. Rows are sorted by word within each partition,
    so that a lookup in the stored postings skips all row groups of other words.
    """
    placed = log.select("host", "path", "line_id", F.explode(tokens("line")).alias("word")).where("word <> ''")
    block = F.floor(F.col("line_id") / POSTING_BLOCK).alias("block")
    return placed.groupBy("word", "host", "path", block).agg(
        F.array_sort(F.collect_set("line_id")).alias("line_ids"), F.count(F.lit(1)).alias("occurrences")
    ).sortWithinPartitions("word")


def word_files(postings: DataFrame) -> DataFrame:
    """``word, host, path, line_ids, occurrences``: the postings of each word and file as one list."""
    parts = F.array_sort(F.collect_list(F.struct("block", "line_ids")))
    return postings.groupBy("word", "host", "path").agg(parts.alias("parts"), F.sum("occurrences").alias("occurrences")).select(
        "word", "host", "path", F.flatten("parts.line_ids").alias("line_ids"), "occurrences"
    )


def lines_with_word(postings: DataFrame, word: str) -> DataFrame:
    """``host, path, line_id`` of every line that has ``word`` as a token."""
    return postings.where(F.col("word") == word).select("host", "path", F.explode("line_ids").alias("line_id"))
