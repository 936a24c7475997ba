"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. Whole passes over a source come first; the
rest of its target is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key scaled by its quality weight, and documents are taken in key order until
their running total of words reaches the budget. Running totals are summed per slice of
the key range and then inside each slice, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096  # slices of the key range per source


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn and split
    ``share`` times all words by weight. No target exceeds ``most`` times its source's
    size; what is above is split again among the others. The windows run over one row per
    source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    )
    # Sources reach their limit in the order of limit per weight. The level is the words per
    # weight that remain once all earlier ones have stopped at their limits.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = totals.withColumn("_level", level).withColumn("_open", limit >= F.col("_level") * F.col("weight"))
    final = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(everyone)
    return levels.withColumn("_final", final).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("_final") * F.col("weight"), limit)).alias("target")
    )


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken``.

    Takes ``doc_id, source, size`` (words) and ``quality``, a positive weight: of equal
    documents, one with twice the weight is twice as likely to come first (null or not
    positive: 1). ``taken`` counts words with repeats and is a multiple of ``size``. The
    document at the edge of a budget is taken if at least half of it fits. Draws depend on
    doc_id and ``seed`` only, so reruns agree; rows with one doc_id share a draw.
    """
    hashed = F.xxhash64(F.lit(seed), "doc_id", F.lit("mix"))
    draw = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    keyed = docs.select("doc_id", "source", "size", (-F.log(draw) / quality).alias("key")).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES).cast("int")
    )
    targets = source_targets(docs, weights, share, most).withColumnRenamed("source", "_source")
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("_source", F.col("slice").alias("_slice"), "_start", "source_size", "target")
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
    ahead = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size")
    chosen = (F.col("_start") + F.col("_ahead") + F.col("size") / 2 <= rest) & (rest > 0)
    return (
        keyed.withColumn("_ahead", ahead)
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .select(
            "doc_id", "size", "source_size", "target",
            F.when(F.col("source_size") > 0, F.col("size") * (passes + chosen.cast("int")))
            .otherwise(0).cast("bigint").alias("taken"),
        )
    )
