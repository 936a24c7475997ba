"""Jobs on wide-table cells kept in plain partitioned Parquet, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import celltable, history, ingest, managed
from quarry.sources.tables import read_table, spread
from quarry.workspace import new_workspace


def wide_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each change did to the cells of the rows that the lookups ask for."""
    cells, changes, asked, catalog = (
        read_table(spark, source_dir, t) for t in ("cells", "mutations", "cell_requests", "wide_tables")
    )
    return history.key_history(cells, changes, asked, catalog)


def wide_set_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every cell of the logged puts on its own; refused ones are stored with a reason."""
    ws = new_workspace(spark, "setcells")
    writes, refused = celltable.single_upserts(
        read_table(spark, source_dir, "mutations"), read_table(spark, source_dir, "wide_tables")
    )
    folder = ws.path("cells")
    celltable.write_cells(read_table(spark, source_dir, "cells"), folder)
    celltable.merge_cells(spark, folder, writes, ["batch", "mutation_id", "position"])
    managed.save_table(refused, ws.database, "refused")
    return celltable.read_cells(spark, folder)


def load_agent_status(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Merge the logged status reports into the stored cells; returns the refused puts."""
    puts, refused = ingest.agent_status_puts(ingest.log_entries(spread(log))[0])
    celltable.merge_cells(spark, folder, puts, ["source_file", "byte_offset", "tuple_no"])
    return refused


def agent_status_to_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the wide table ``agent_status`` up to date from the query log."""
    ws = new_workspace(spark, "agentwide")
    folder = ws.path("cells")
    celltable.write_cells(read_table(spark, source_dir, "cells").where(F.col("table_name") == ingest.AGENT_WIDE_TABLE), folder)
    refused = load_agent_status(spark, read_table(spark, source_dir, "general_log"), folder)
    managed.save_table(refused, ws.database, "refused")
    return celltable.read_cells(spark, folder).drop("table_name")


def wide_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every row of the wide tables as one record, and read the records back."""
    ws = new_workspace(spark, "wideexport")
    records, set_aside = celltable.export_rows(read_table(spark, source_dir, "cells"))
    records.write.parquet(ws.path("records"))
    set_aside.write.parquet(ws.path("set_aside"))
    return spark.read.parquet(ws.path("records"))


WIDE_SET_CELLS_SQL = """
WITH p AS (
  SELECT *, unnest(range(greatest(coalesce(len(columns), 0), coalesce(len(cell_values), 0)))) AS i
  FROM mutations WHERE op = 'put'),
u AS (
  SELECT table_name, row_key, family, columns[i + 1] AS qualifier, epoch_ms(ts) AS version, cell_values[i + 1] AS value,
         batch, mutation_id, i
  FROM p JOIN wide_tables USING (table_name)
  WHERE row_key <> '' AND list_contains(families, family)),
w AS (
  SELECT table_name, row_key, family, qualifier, version, value, -1 AS batch, -1 AS mutation_id, -1 AS i FROM cells
  UNION ALL BY NAME
  SELECT * FROM u WHERE qualifier IS NOT NULL AND value IS NOT NULL AND strlen(value) <= 500000)
SELECT table_name, row_key, family, qualifier, version, arg_max(value, (batch, mutation_id, i)) AS value
FROM w GROUP BY ALL
"""

WIDE_EXPORT_ROWS_SQL = """
WITH l AS (
  SELECT table_name, row_key, family || ':' || qualifier AS k, arg_max(value, version) AS value
  FROM cells WHERE NOT contains(family, ':') GROUP BY table_name, row_key, family, qualifier)
SELECT table_name, row_key, map(list(k ORDER BY k), list(value ORDER BY k)) AS columns FROM l GROUP BY ALL
"""
