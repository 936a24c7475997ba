"""Input tables stored as one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of plain text files: ``path, block_start, seq, line``.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r`` (Spark's default line reader).
    ``(path, block_start, seq)`` restores file order after any shuffle: ``block_start``
    is the file split a line came from and ``seq`` grows with the line inside a split.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


def collection_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A small list of strings as a ``line`` DataFrame (for tests and examples)."""
    return spark.createDataFrame([(s,) for s in lines], "line string")


def spread(df: DataFrame) -> DataFrame:
    """Spread a single-split scan over all cores before CPU-heavy parsing.

    A small table stored as one Parquet row group is read by one task, and parsing after
    it would run on one core. Only that case is changed: the extra shuffle then moves at
    most one split of data. Inputs with several splits are returned unchanged, so a
    large input is never reshuffled just to raise parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if cores <= 1 or df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(cores)
