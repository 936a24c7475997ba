"""Global positions in a total order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``pos``: the 0-based place of each row in the order of ``order_cols``.

    Rows are range-partitioned and sorted on the order columns, so each task holds one
    slice of the order. The slices are checkpointed to the shared checkpoint folder,
    which fixes the sampled range bounds and the row ids, then each slice's row count
    gives its offset. The offsets table has one row per partition.
    The order columns must identify rows uniquely for positions to be deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_id", _PARTITION_BITS))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = sizes.select("_part", "_first", before.alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("pos", F.col("_offset") + F.col("_id") - F.col("_first"))
        .drop("_part", "_id", "_first", "_offset")
    )


def block_positions(
    df: DataFrame, group_cols: list[str], order_col: str, block_size: int = 1 << 20
) -> DataFrame:
    """``df`` with ``pos``: 0-based place in the order of ``group_cols`` then ``order_col``.

    ``order_col`` is an integer (a line number or byte offset). Rows are cut into blocks of
    ``block_size`` consecutive values; each block is numbered by its own small window
    and shifted by the number of rows in all earlier blocks. Only the per-block counts
    (one row per block) pass through a single ordered window. Deterministic, so it needs
    no checkpoint. ``(group_cols, order_col)`` must identify rows uniquely.
    """
    blocks = [*group_cols, "_block"]
    # One shuffle by block serves the block counts, the join with the offsets and the
    # numbering window; a block holds at most ``block_size`` rows.
    with_block = df.withColumn("_block", F.floor(F.col(order_col) / block_size)).repartition(*blocks)
    counts = with_block.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(
        F.sum("_rows").over(Window.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select(*blocks, before.alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(*blocks).orderBy(order_col)) - 1
    return (
        with_block.withColumn("_inner", inner)
        .join(offsets, blocks)
        .withColumn("pos", (F.col("_offset") + F.col("_inner")).cast("bigint"))
        .drop("_block", "_offset", "_inner")
    )
