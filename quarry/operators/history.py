"""What each change of a wide-table change log did to the cells of chosen rows.

A cell's life runs from its first write to the next delete that covers it. Every write looks
ahead for that delete; within a life, the newest version is a running maximum. So the history
comes from a few windows over blocks of the log, and a row key with very many changes is spread
over as many tasks as it has delivery batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.wide import CELL, epoch_millis
from quarry.operators.mutations import with_reason
from quarry.operators.sequences import running_extreme

ROW = ["table_name", "row_key"]


def _events(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored cells, put columns and deletes: one row each, in the shape of a write."""
    stored = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("v")).select(
        *CELL, F.lit(-1).cast("bigint").alias("batch"), F.lit(-1).cast("bigint").alias("mutation_id"),
        F.lit(None).cast("string").alias("op"), "v.version", "v.value",
    )
    entries = F.arrays_zip("columns", "cell_values")
    last_named = F.filter(  # a column named twice takes its last value
        entries, lambda x, i: ~F.array_contains(F.slice("columns", i + 2, F.size("columns")), x["columns"])
    )
    puts = valid.where("op = 'put'").select(
        *ROW, "family", "batch", "mutation_id", "op", epoch_millis(F.col("ts")).alias("version"), F.explode(last_named).alias("e")
    )
    named = F.when(F.col("op") == "delete_column", F.array_distinct("columns")).otherwise(F.array(F.lit(None).cast("string")))
    deletes = valid.where("op <> 'put'").select(
        *ROW, F.when(F.col("op") != "delete_row", F.col("family")).alias("family"), F.explode(named).alias("qualifier"),
        "batch", "mutation_id", "op", F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("string").alias("value"),
    )
    writes = puts.select(
        *ROW, "family", F.col("e.columns").alias("qualifier"), "batch", "mutation_id", "op", "version", F.col("e.cell_values").alias("value")
    )
    return stored.unionByName(writes).unionByName(deletes)


def key_history(cells: DataFrame, changes: DataFrame, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every cell that a valid change writes or removes in ``rows``, with its value before and after.

    ``rows`` holds ``table_name, row_key``; repeated ones count once. Returns ``mutation_id,
    batch, op, table_name, row_key, family, qualifier, value_before, value_after``. The values are
    those of the cell's newest version, NULL while the cell does not exist. Changes apply in the
    order of (batch, mutation_id), after the stored ``cells``. Invalid changes and deletes of
    missing cells give no rows.
    """
    asked = rows.select(*ROW).distinct()
    valid = with_reason(changes.join(asked, ROW, "left_semi"), catalog).where("reason is null")
    events = _events(cells.join(asked, ROW, "left_semi"), valid)
    place, block = ["batch", "mutation_id"], F.col("batch")
    for op, keys in (("delete_row", ROW), ("delete_family", [*ROW, "family"]), ("delete_column", CELL)):
        delete = F.when(F.col("op") == op, F.struct(*place, "op"))
        events = running_extreme(events, keys, place, block, delete, f"next_{op}", ahead=True)
    writes = events.where("op is null or op = 'put'").withColumn(
        "ended_by", F.least("next_delete_row", "next_delete_family", "next_delete_column")
    )
    writes = writes.select(*CELL, *place, "op", "ended_by", F.struct("version", *place, "value").alias("write"))
    # A life without an end needs a key that is not null.
    writes = writes.withColumn("life", F.coalesce("ended_by.mutation_id", F.lit(-1)))
    life = [*CELL, "life"]
    puts = running_extreme(writes, life, place, block, F.col("write"), "before").where("op is not null").select(
        "mutation_id", "batch", "op", *CELL, F.col("before.value").alias("value_before"),
        F.greatest("before", "write")["value"].alias("value_after"),
    )
    deletes = writes.where("ended_by is not null").groupBy(*life).agg(F.first("ended_by").alias("d"), F.max("write").alias("last"))
    return puts.unionByName(deletes.select(
        "d.mutation_id", "d.batch", "d.op", *CELL, F.col("last.value").alias("value_before"),
        F.lit(None).cast("string").alias("value_after"),
    ))
