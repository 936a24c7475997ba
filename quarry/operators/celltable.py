"""Wide-table cells in plain Parquet, partitioned so that a merge rewrites only what changes.

A table of cells is a folder with one sub-folder per table, family and key bucket. A row key
always falls into the same bucket, so new cells touch the buckets of their own keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.wide import CELL, CELL_COLUMNS, MAX_VALUE_BYTES, epoch_millis

BUCKETS = 8
PARTITION = ["table_name", "family", "bucket"]
_SCHEMA = "row_key string, qualifier string, version bigint, value string, table_name string, family string, bucket int"


def _store(cells: DataFrame, folder: str, buckets: int) -> None:
    placed = cells.select(*CELL_COLUMNS, F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int").alias("bucket"))
    # By row key too, so that a large bucket is written by several tasks.
    placed.repartition(*PARTITION, F.pmod(F.hash("row_key"), F.lit(8))).write.partitionBy(*PARTITION).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(folder)


def write_cells(cells: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Store cells as the first content of ``folder``."""
    _store(cells, folder, buckets)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(folder).select(*CELL_COLUMNS)


def merge_cells(spark: SparkSession, folder: str, writes: DataFrame, order: list[str], buckets: int = BUCKETS) -> None:
    """Insert or replace cell versions; ``buckets`` as when the folder was written.

    ``writes`` holds cells and the columns ``order``; of several writes of the same version, the
    last in that order counts, and any of them replaces a stored one. Merging the same writes again
    changes nothing, so a merge that was cut off can be repeated. Partitions without new cells are
    neither read nor written.
    """
    last = writes.groupBy(*CELL, "version").agg(F.max_by("value", F.struct(*order)).alias("value")).checkpoint()
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")
    # At most tables x families x buckets rows: the table's own partitions.
    touched = last.select("table_name", "family", bucket.alias("bucket")).distinct()
    partitions = [tuple(r) for r in touched.collect()]
    if not partitions:
        return
    in_touched = F.struct(*PARTITION).isin([F.struct(F.lit(t), F.lit(f), F.lit(b)) for t, f, b in partitions])
    stored = spark.read.schema(_SCHEMA).parquet(folder).where(
        F.col("table_name").isin(sorted({t for t, _, _ in partitions})) & F.col("family").isin(sorted({f for _, f, _ in partitions}))
        & in_touched
    )
    kept = stored.join(last, [*CELL, "version"], "left_anti").select(*CELL_COLUMNS)
    _store(kept.unionByName(last.select(*CELL_COLUMNS)), folder, buckets)


def single_upserts(mutations: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(writes, refused): every position of the puts' arrays as an upsert of its own.

    Where one array is shorter or NULL, its missing elements are NULL. ``writes`` are cells with
    ``batch, mutation_id, position``; ``refused`` names ``mutation_id, position`` and the reason. A
    refused position does not affect its neighbours. ``catalog`` is table metadata with one row per
    wide table.
    """
    known = F.broadcast(catalog.select("table_name", F.col("families").alias("_families"), F.lit(True).alias("_known")))
    longest = F.greatest(*[F.coalesce(F.array_size(c), F.lit(0)) for c in ("columns", "cell_values")])
    positions = F.when(longest > 0, F.sequence(F.lit(0), longest - 1))
    single = mutations.where("op = 'put'").withColumn("position", F.explode(positions)).join(known, "table_name", "left").select(
        "table_name", "row_key", "family", F.get("columns", "position").alias("qualifier"), epoch_millis(F.col("ts")).alias("version"),
        F.get("cell_values", "position").alias("value"), "batch", "mutation_id", "position", "_families", "_known",
    )
    declared = F.coalesce(F.array_contains("_families", F.col("family")), F.lit(False))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_table")
        .when(F.coalesce(F.col("row_key"), F.lit("")) == "", "bad_row_key")
        .when(~declared, "unknown_family")
        .when(F.col("qualifier").isNull(), "no_column")
        .when(F.col("value").isNull(), "no_value")
        .when(F.octet_length("value") > MAX_VALUE_BYTES, "value_too_large")
    )
    judged = single.withColumn("reason", reason)
    writes = judged.where("reason is null").select(*CELL_COLUMNS, "batch", "mutation_id", "position")
    return writes, judged.where("reason is not null").select("mutation_id", "position", "reason")


def export_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, set_aside): one record per row with its latest values by ``family:qualifier``.

    The first colon of a key ends the family's name, so the map can be split again without loss.
    Cells of a family whose name holds a colon are set aside.
    """
    ambiguous = F.col("family").contains(":")
    latest = cells.where(~ambiguous).groupBy(*CELL).agg(F.max_by("value", "version").alias("value"))
    entry = F.struct(F.concat("family", F.lit(":"), "qualifier").alias("key"), "value")
    records = latest.groupBy("table_name", "row_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("columns")
    )
    return records, cells.where(ambiguous)
