"""Key-range layout of wide tables: boundaries, buckets and range sizes.

Boundaries are sorted by UTF-8 bytes (Spark's string order) with repeats dropped; m
boundaries give buckets 0..m and a key's bucket is the number of boundaries <= key.
Boundary lists come from the table catalog, one small array per table, and are
broadcast to the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_positions

# Boundaries of a table that declares no split keys: '1|' to '9|'.
DEFAULT_SPLIT_KEYS = ["1|", "2|", "3|", "4|", "5|", "6|", "7|", "8|", "9|"]


def _clean(keys: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(keys, lambda x: x.isNotNull())))


def split_key_bounds(catalog: DataFrame, defaults: bool = True) -> DataFrame:
    """``table_name, bounds`` from declared split keys (or the defaults when none)."""
    keys = F.col("split_keys")
    declared = keys.isNotNull() & (F.size(keys) > 0)
    fallback = F.array(*[F.lit(k) for k in DEFAULT_SPLIT_KEYS]) if defaults else F.lit(None)
    bounds = F.when(declared, keys).otherwise(fallback)
    out = catalog.select("table_name", _clean(bounds).alias("bounds"))
    return out if defaults else out.where(F.col("bounds").isNotNull())


def has_hex_range() -> Column:
    """True for catalog rows with hex_start, hex_end and hex_regions all set."""
    return (
        F.col("hex_start").isNotNull() & F.col("hex_end").isNotNull() & F.col("hex_regions").isNotNull()
    )


def hex_bounds_expr() -> Column:
    """Boundary i = start + i * floor((end - start) / n), i = 1..n-1, as 16 hex digits."""
    start = F.conv("hex_start", 16, 10).cast("decimal(38,0)")
    end = F.conv("hex_end", 16, 10).cast("decimal(38,0)")
    n = F.col("hex_regions")
    step = F.floor((end - start) / n)
    steps = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    bounds = F.transform(
        steps,
        lambda i: F.lpad(F.lower(F.conv((start + i * step).cast("decimal(38,0)").cast("string"), 10, 16)), 16, "0"),
    )
    return _clean(bounds)


def hex_bounds(catalog: DataFrame) -> DataFrame:
    """``table_name, bounds`` for tables with hex_start, hex_end and hex_regions set."""
    return catalog.where(has_hex_range()).select("table_name", hex_bounds_expr().alias("bounds"))


def presplit_bounds(catalog: DataFrame) -> DataFrame:
    """Bounds of pre-split tables: the hex range when set, else non-empty split keys."""
    keys = F.col("split_keys")
    bounds = F.when(has_hex_range(), hex_bounds_expr()).when(
        keys.isNotNull() & (F.size(keys) > 0), _clean(keys)
    )
    return catalog.select("table_name", bounds.alias("bounds")).where(F.col("bounds").isNotNull())


def bucket_of(key: Column, bounds: Column) -> Column:
    return F.size(F.filter(bounds, lambda b: b <= key))


def with_bucket(cells: DataFrame, bounds: DataFrame) -> DataFrame:
    """Cells of the bounded tables with their ``bucket`` (bounds: a few rows, broadcast)."""
    return cells.join(F.broadcast(bounds), "table_name").withColumn(
        "bucket", bucket_of(F.col("row_key"), F.col("bounds"))
    ).drop("bounds")


def bucket_ranges(bounds: DataFrame) -> DataFrame:
    """``table_name, bucket, lower, upper`` for buckets 0..m of each table."""
    b = F.col("bounds")
    return bounds.select(
        "table_name", "bounds", F.explode(F.sequence(F.lit(0), F.size(b))).alias("bucket")
    ).select(
        "table_name",
        "bucket",
        F.when(F.col("bucket") > 0, F.try_element_at(b, F.col("bucket"))).alias("lower"),
        F.try_element_at(b, F.col("bucket") + 1).alias("upper"),
    )


def range_sizes(cells: DataFrame, bounds: DataFrame) -> DataFrame:
    """Distinct row keys per bucket, zeros included: ``table_name, bucket, lower, upper, row_keys``."""
    keys = with_bucket(cells.select("table_name", "row_key"), bounds)
    counts = keys.groupBy("table_name", "bucket").agg(F.count_distinct("row_key").alias("row_keys"))
    return bucket_ranges(bounds).join(counts, ["table_name", "bucket"], "left").select(
        "table_name", "bucket", "lower", "upper",
        F.coalesce("row_keys", F.lit(0)).cast("bigint").alias("row_keys"),
    )


def balanced_bounds(cells: DataFrame, k: int) -> DataFrame:
    """``table_name, bounds``: up to k-1 existing keys splitting each table's keys evenly.

    Keys get their exact place in (table, key) order; the boundary j of a table with N
    keys is the key at place floor(j * N / k), so bucket sizes differ by at most one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = cells.select("table_name", "row_key").distinct()
    placed = global_positions(keys, ["table_name", "row_key"])
    tables = placed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first")
    )
    r = F.col("pos") - F.col("first")
    j = F.floor((r * k + F.col("n") - 1) / F.col("n"))
    is_bound = (j >= 1) & (j <= k - 1) & (F.floor(j * F.col("n") / k) == r)
    picked = placed.join(F.broadcast(tables), "table_name").where(is_bound)
    bounds = picked.groupBy("table_name").agg(F.array_sort(F.collect_list("row_key")).alias("bounds"))
    return tables.select("table_name").join(bounds, "table_name", "left").select(
        "table_name", F.coalesce("bounds", F.array().cast("array<string>")).alias("bounds")
    )
