"""Key-range layout jobs: range sizes, hex ranges, pre-split storage, balanced splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import layout
from quarry.plans.widestore import open_store
from quarry.sources.tables import read_table


def key_range_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = read_table(spark, source_dir, "wide_tables")
    return layout.range_sizes(read_table(spark, source_dir, "cells"), layout.split_key_bounds(catalog))


def hex_range_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = read_table(spark, source_dir, "wide_tables")
    return layout.range_sizes(read_table(spark, source_dir, "cells"), layout.hex_bounds(catalog))


def presplit_refusals(catalog: DataFrame) -> DataFrame:
    """Catalog rows that cannot be laid out: ``table_name, reason``."""
    name = F.col("table_name")
    reason = F.when(name.isNull() | (F.trim(name) == ""), "blank_table_name").when(
        F.col("families").isNull()
        | (F.size(F.filter("families", lambda f: f.isNotNull())) == 0),
        "no_families",
    )
    return catalog.select("table_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def wide_presplit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every pre-split table's cells by family and key-range bucket, sorted by key."""
    catalog = read_table(spark, source_dir, "wide_tables")
    refused = {r.table_name for r in presplit_refusals(catalog).collect()}
    store = open_store(spark, source_dir, "presplit")
    bounds = layout.presplit_bounds(catalog.where(~F.col("table_name").isin(list(refused) or [""])))
    tables = sorted(r.table_name for r in bounds.select("table_name").collect())
    bucketed = layout.with_bucket(store.cells(tables), bounds)
    store.replace(bucketed, tables, buckets=True)
    return store.cells(tables, with_bucket=True)


def balanced_split_keys(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    cells = read_table(spark, source_dir, "cells")
    return layout.range_sizes(cells, layout.balanced_bounds(cells, k))


# Reference SQL (DuckDB dialect); used by the tests. Boundary lists come from the catalog.
_RANGES = """
WITH b AS ({bounds}),
k AS (SELECT DISTINCT table_name, row_key FROM cells),
kb AS (SELECT k.table_name, k.row_key,
              len(list_filter(b.bounds, lambda x: x <= k.row_key)) AS bucket
       FROM k JOIN b USING (table_name)),
r AS (SELECT table_name, bounds, unnest(range(len(bounds) + 1)) AS bucket FROM b)
SELECT r.table_name, r.bucket::INT AS bucket,
       CASE WHEN r.bucket > 0 THEN r.bounds[r.bucket] END AS lower,
       CASE WHEN r.bucket < len(r.bounds) THEN r.bounds[r.bucket + 1] END AS upper,
       (SELECT count(*) FROM kb WHERE kb.table_name = r.table_name AND kb.bucket = r.bucket)::BIGINT AS row_keys
FROM r
"""

KEY_RANGE_BUCKETS_SQL = _RANGES.format(bounds="""
  SELECT table_name, list_sort(list_distinct(list_filter(
    CASE WHEN split_keys IS NOT NULL AND len(split_keys) > 0 THEN split_keys
         ELSE ['1|', '2|', '3|', '4|', '5|', '6|', '7|', '8|', '9|'] END, lambda x: x IS NOT NULL))) AS bounds
  FROM wide_tables""")

HEX_RANGE_BUCKETS_SQL = _RANGES.format(bounds="""
  SELECT table_name, list_sort(list_distinct(list_transform(
    CASE WHEN hex_regions > 1 THEN range(1, hex_regions) ELSE [] END,
    lambda i: lpad(lower(hex((('0x' || hex_start)::UHUGEINT
           + i::UHUGEINT * ((('0x' || hex_end)::UHUGEINT - ('0x' || hex_start)::UHUGEINT) // hex_regions::UHUGEINT))::UBIGINT)), 16, '0')
  ))) AS bounds
  FROM wide_tables
  WHERE hex_start IS NOT NULL AND hex_end IS NOT NULL AND hex_regions IS NOT NULL""")

WIDE_PRESPLIT_SQL = """
WITH b AS (
  SELECT table_name, CASE
    WHEN hex_start IS NOT NULL AND hex_end IS NOT NULL AND hex_regions IS NOT NULL THEN
      list_sort(list_distinct(list_transform(
        CASE WHEN hex_regions > 1 THEN range(1, hex_regions) ELSE [] END,
        lambda i: lpad(lower(hex((('0x' || hex_start)::UHUGEINT
           + i::UHUGEINT * ((('0x' || hex_end)::UHUGEINT - ('0x' || hex_start)::UHUGEINT)
                            // hex_regions::UHUGEINT))::UBIGINT)), 16, '0'))))
    WHEN split_keys IS NOT NULL AND len(split_keys) > 0 THEN
      list_sort(list_distinct(list_filter(split_keys, lambda x: x IS NOT NULL)))
    END AS bounds
  FROM wide_tables
  WHERE table_name IS NOT NULL AND trim(table_name) <> '' AND len(list_filter(families, lambda f: f IS NOT NULL)) > 0)
SELECT c.table_name, c.row_key, c.family, c.qualifier, c.version, c.value,
       len(list_filter(b.bounds, lambda x: x <= c.row_key))::INT AS bucket
FROM cells c JOIN b USING (table_name) WHERE b.bounds IS NOT NULL
"""
