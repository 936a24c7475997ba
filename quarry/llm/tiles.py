"""Deal the groups of a comparison into tiles of bounded size.

A group whose members must all be compared with each other is cut into blocks, and each pair of
blocks is one tile. Small groups are a single tile. A group of any size is thus compared in full,
by many tasks, each of which holds two blocks at most; its rows are repeated once per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, keys: list[str], spread_by: Column, block_rows: int) -> DataFrame:
    """``rows`` with ``block``, ``tile_a`` and ``tile_b``; group by keys and both tile columns.

    Within a tile, rows of different ``block`` are to be compared with each other, and if the
    tile has one block only (``tile_a = tile_b``), all of its rows. ``spread_by`` deals the rows
    of a group evenly, in blocks of about ``block_rows``.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("_n") / block_rows), F.lit(1)).cast("int")
    dealt = rows.join(sizes, keys, "left").withColumn("_blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(spread_by, F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.select(
        *rows.columns, "block", F.least("block", "_other").alias("tile_a"), F.greatest("block", "_other").alias("tile_b")
    )
