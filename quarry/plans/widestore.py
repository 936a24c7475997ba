"""Jobs that change wide tables: create, drop, puts and deletes, pruning, copies.

Each job opens a fresh store (see :class:`quarry.sources.widestore.WideStore`) whose
tables are declared from the ``wide_tables`` catalog and whose cells start as the
given ``cells`` dataset, read in place. Results are read back from the store.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changelog, managed, mutations, wide
from quarry.plans.wide import table1_typed_rows
from quarry.sources.tables import read_table
from quarry.sources.widestore import WideStore, WideTable
from quarry.workspace import new_workspace


def catalog_tables(catalog: DataFrame) -> list[WideTable]:
    """Table definitions from a catalog DataFrame (table metadata, a few rows)."""
    return [
        WideTable(
            r["table_name"], tuple(r["families"] or ()), r["max_versions"],
            tuple(r["split_keys"]) if r["split_keys"] is not None else None,
            r["hex_start"], r["hex_end"], r["hex_regions"],
        )
        for r in catalog.collect()
    ]


def open_store(spark: SparkSession, source_dir: str, name: str, with_cells: bool = True) -> WideStore:
    """A fresh store holding the catalog's tables and, optionally, the given cells."""
    ws = new_workspace(spark, name)
    store = WideStore(spark, ws.path("wide"))
    tables = catalog_tables(read_table(spark, source_dir, "wide_tables"))
    if with_cells:
        cells = f"{source_dir.rstrip('/')}/cells.parquet"
        tables = [replace(t, data_paths=(cells,)) for t in tables]
    store.create_tables(tables)
    return store


def wide_create(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every catalog table (twice: existing tables are left alone); list families."""
    store = open_store(spark, source_dir, "widecreate", with_cells=False)
    store.create_tables(catalog_tables(read_table(spark, source_dir, "wide_tables")))
    return store.families()


def wide_list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide tables of a store whose workspace also holds a managed table."""
    ws = new_workspace(spark, "widelist")
    managed.create_table(spark, ws.database, "user_sample", managed.USER_SAMPLE_SCHEMA)
    store = WideStore(spark, ws.path("wide"))
    store.create_tables(catalog_tables(read_table(spark, source_dir, "wide_tables")))
    return store.list_tables()


def wide_drop_table(spark: SparkSession, source_dir: str, table: str = "user_profile") -> DataFrame:
    store = open_store(spark, source_dir, "widedrop")
    store.drop_table(table)
    return store.list_tables()


def wide_drop_family(
    spark: SparkSession, source_dir: str, table: str = "agent_status", family: str = "n"
) -> DataFrame:
    """Remove one family with its cells; refusals raise and change nothing."""
    store = open_store(spark, source_dir, "widedropfamily")
    store.drop_family(table, family)
    return store.cells()


def _apply(spark: SparkSession, source_dir: str, name: str, ops: list[str] | None,
           batches_per_step: int | None = None) -> WideStore:
    store = open_store(spark, source_dir, name)
    changes = read_table(spark, source_dir, "mutations")
    if ops is not None:
        changes = changes.where(F.col("op").isin(ops))
    changelog.apply_change_log(store, changes, batches_per_step)
    return store


def wide_put(spark: SparkSession, source_dir: str) -> DataFrame:
    return _apply(spark, source_dir, "wideput", ["put"]).cells()


def wide_delete_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _apply(spark, source_dir, "widedelcols", ["delete_column"]).cells()


def wide_delete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _apply(spark, source_dir, "widedelrows", ["delete_row"]).cells()


# One day of hourly delivery batches per step: progress is recorded after each day.
BATCHES_PER_STEP = 24


def wide_apply_mutations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole change log applied in order, a day of batches per recorded step."""
    return _apply(spark, source_dir, "wideapply", None, BATCHES_PER_STEP).cells()


def wide_mutation_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return mutations.rejects(
        read_table(spark, source_dir, "mutations"), read_table(spark, source_dir, "wide_tables")
    )


def wide_version_prune(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each cell's newest max_versions versions and rewrite the stored tables."""
    store = open_store(spark, source_dir, "wideprune")
    kept = wide.prune_versions(store.cells(), store.catalog())
    store.replace(kept, store.table_names())
    return store.cells()


def wide_pivot_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """table1's latest cells as a typed managed table, one row per key."""
    ws = new_workspace(spark, "widepivot")
    rows = table1_typed_rows(read_table(spark, source_dir, "cells"))
    managed.save_table(rows, ws.database, "table1_rows")
    return spark.table(ws.table("table1_rows"))


# Reference SQL (DuckDB dialect) for the jobs above; the tests compare with it.
WIDE_MUTATION_REJECTS_SQL = """
WITH m AS (SELECT m.*, w.table_name IS NOT NULL AS known, w.families
           FROM mutations m LEFT JOIN wide_tables w USING (table_name)),
r AS (
  SELECT mutation_id, batch, CASE
    WHEN NOT known THEN 'unknown_table'
    WHEN op IS NULL OR op NOT IN ('put', 'delete_column', 'delete_row', 'delete_family') THEN 'bad_op'
    WHEN row_key IS NULL OR row_key = '' THEN 'bad_row_key'
    WHEN op IN ('put', 'delete_column', 'delete_family')
         AND (family IS NULL OR NOT coalesce(list_contains(families, family), false)) THEN 'unknown_family'
    WHEN op IN ('put', 'delete_column')
         AND (columns IS NULL OR len(columns) = 0 OR list_count(columns) < len(columns)) THEN 'bad_columns'
    WHEN op = 'put' AND (cell_values IS NULL OR list_count(cell_values) < len(cell_values)
                         OR len(cell_values) <> len(columns)) THEN 'bad_columns'
    WHEN op = 'put' AND list_max(list_transform(cell_values, lambda v: octet_length(encode(v)))) > 500000
         THEN 'value_too_large'
  END AS reason FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Final cells: each cell version keeps its last write and survives unless a delete of its
# column, family or row comes after that write (positions in (batch, mutation_id) order).
_APPLY = """
WITH bad AS ({rejects}),
v AS (SELECT * FROM mutations WHERE {ops} AND mutation_id NOT IN (SELECT mutation_id FROM bad)),
w AS (
  SELECT table_name, row_key, family, qualifier, version, value, -1 AS b, -1 AS m, -1 AS i FROM cells
  UNION ALL
  SELECT table_name, row_key, family, unnest(columns) AS qualifier,
         epoch_ms(ts) AS version, unnest(cell_values) AS value, batch, mutation_id,
         unnest(range(len(columns))) AS i
  FROM v WHERE op = 'put'),
last AS (
  SELECT table_name, row_key, family, qualifier, version,
         arg_max(value, (b, m, i)) AS value, max((b, m, i)) AS pos
  FROM w GROUP BY ALL),
d AS (
  SELECT table_name, row_key, op, family, unnest(CASE WHEN op = 'delete_column' THEN columns ELSE [NULL] END) AS qualifier,
         (batch, mutation_id, 0) AS pos
  FROM v WHERE op <> 'put')
SELECT l.table_name, l.row_key, l.family, l.qualifier, l.version, l.value FROM last l
WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.table_name = l.table_name AND d.row_key = l.row_key AND d.pos > l.pos
   AND (d.op = 'delete_row'
        OR (d.op = 'delete_family' AND d.family = l.family)
        OR (d.op = 'delete_column' AND d.family = l.family AND d.qualifier = l.qualifier)))
"""

WIDE_APPLY_MUTATIONS_SQL = _APPLY.format(rejects=WIDE_MUTATION_REJECTS_SQL, ops="true")
WIDE_PUT_SQL = _APPLY.format(rejects=WIDE_MUTATION_REJECTS_SQL, ops="op = 'put'")
WIDE_DELETE_COLUMNS_SQL = _APPLY.format(rejects=WIDE_MUTATION_REJECTS_SQL, ops="op = 'delete_column'")
WIDE_DELETE_ROWS_SQL = _APPLY.format(rejects=WIDE_MUTATION_REJECTS_SQL, ops="op = 'delete_row'")

WIDE_VERSION_PRUNE_SQL = """
SELECT table_name, row_key, family, qualifier, version, value FROM (
  SELECT c.*, w.max_versions,
         row_number() OVER (PARTITION BY c.table_name, row_key, family, qualifier ORDER BY version DESC) AS k
  FROM cells c JOIN wide_tables w USING (table_name))
WHERE k <= max_versions
"""

WIDE_DROP_FAMILY_SQL = """
SELECT table_name, row_key, family, qualifier, version, value FROM cells
WHERE table_name IN (SELECT table_name FROM wide_tables)
  AND NOT (table_name = 'agent_status' AND family = 'n')
"""

WIDE_CREATE_SQL = """
SELECT DISTINCT table_name, unnest(families) AS family, max_versions FROM wide_tables
"""

WIDE_LIST_TABLES_SQL = "SELECT table_name FROM wide_tables"

WIDE_DROP_TABLE_SQL = "SELECT table_name FROM wide_tables WHERE table_name <> 'user_profile'"
