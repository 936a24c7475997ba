"""Plain text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, folder: str, folder_columns: list[str] | None = None) -> DataFrame:
    """One row per line of the text files under ``folder``: ``file, line_no, line``.

    ``folder_columns`` names columns that the folder structure holds, as in ``host=a/x.log``;
    they are returned as text. Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``, and a byte order
    mark at the start of a file is dropped. ``line_no`` counts from 1 without gaps. Spark reads a
    large file in several splits: each numbers its own lines, and the lines of the splits before it
    are added from a table with one row per split. No file is ever ordered as a whole.
    """
    names = folder_columns or []
    schema = ", ".join(["value string", *(f"`{c}` string" for c in names)])
    lines = spark.read.schema(schema).text(folder).select(
        *names, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    # Within a split, ids follow each other; both scans cut the files alike.
    splits = lines.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(offsets, ["file", "_split"]).select(
        *names, "file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    )
