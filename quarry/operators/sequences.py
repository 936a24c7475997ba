"""Looking back or ahead in long ordered sequences without one task per sequence.

A busy host, thread, agent or row key can own a large share of all rows. A plain window over
it would order all of them in one task. Here a sequence is cut into blocks (an hour, a batch,
a range of line numbers). Each block has its own window, and what earlier blocks contribute
comes from a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_extreme(
    rows: DataFrame, keys: list[str], order: list[str], block: Column, value: Column, name: str,
    ahead: bool = False, inclusive: bool = False,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the earlier rows of the same ``keys``.

    With ``ahead``, it is the least value of the later rows. A ``value`` that begins with the
    order columns thus gives the nearest row that has one. NULL values are skipped.
    ``inclusive`` counts the row itself. ``block`` must not fall as the order grows.
    """
    side, pick, combine = (F.desc, F.min, F.least) if ahead else (F.asc, F.max, F.greatest)
    marked = rows.withColumn("_block", block).withColumn("_value", value)
    part = [*keys, "_block"]
    within = Window.partitionBy(*part).orderBy(*[side(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    earlier = Window.partitionBy(*keys).orderBy(side("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy(*part).agg(pick("_value").alias("_value"))
    carried = blocks.select(*part, pick("_value").over(earlier).alias("_carried"))
    found = marked.withColumn("_own", pick("_value").over(within)).join(carried, part, "left")
    return found.withColumn(name, combine("_own", "_carried")).drop("_block", "_value", "_own", "_carried")


def hour_number(time: Column) -> Column:
    """Hours since 1970 of a TIMESTAMP_NTZ: a block for sequences in time order."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)
