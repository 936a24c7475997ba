"""Validation and application of a wide-table change log.

A change log row is ``mutation_id, batch, ts, table_name, op, row_key, family, columns,
cell_values``; changes apply in (batch, mutation_id) order. Instead of replaying them
one at a time, the final state is computed in one declarative pass:

* every write (a stored cell version, or one column of a valid put) has a position in
  the order; stored cells come before every change;
* a cell version keeps the value of its last write;
* it survives unless a delete covering it (its column, its family in its row, or its
  whole row) comes after that last write.

Deletes are first reduced to one row per row key, so the join with the cells has a
small side per key and Spark's skew handling can split a hot row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.wide import CELL, CELL_COLUMNS, MAX_VALUE_BYTES, epoch_millis

OPS = ["put", "delete_column", "delete_row", "delete_family"]


def with_reason(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each mutation with ``reason``: the first failed check, or NULL when valid.

    ``catalog`` has ``table_name, families``; it is table metadata, one row per wide
    table, so it is broadcast.
    """
    cat = F.broadcast(
        catalog.select(F.col("table_name").alias("_t"), F.col("families").alias("_families"))
    )
    m = mutations.join(cat, F.col("table_name") == F.col("_t"), "left")
    op = F.col("op")
    uses_family = op.isin("put", "delete_column", "delete_family")
    uses_columns = op.isin("put", "delete_column")
    columns, values = F.col("columns"), F.col("cell_values")
    bad_columns = (
        columns.isNull() | (F.size(columns) == 0) | F.exists(columns, lambda x: x.isNull())
    )
    bad_values = (
        values.isNull()
        | F.exists(values, lambda x: x.isNull())
        | (F.size(values) != F.size(columns))
    )
    too_large = F.exists(values, lambda x: F.octet_length(x) > MAX_VALUE_BYTES)
    reason = (
        F.when(F.col("_t").isNull(), "unknown_table")
        .when(op.isNull() | ~op.isin(*OPS), "bad_op")
        .when(F.col("row_key").isNull() | (F.col("row_key") == ""), "bad_row_key")
        .when(
            uses_family
            & (F.col("family").isNull() | ~F.coalesce(F.array_contains("_families", F.col("family")), F.lit(False))),
            "unknown_family",
        )
        .when(uses_columns & bad_columns, "bad_columns")
        .when((op == "put") & bad_values, "bad_columns")
        .when((op == "put") & too_large, "value_too_large")
    )
    return m.withColumn("reason", reason).drop("_t", "_families")


def rejects(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Invalid mutations: ``mutation_id, batch, reason``."""
    return (
        with_reason(mutations, catalog)
        .where(F.col("reason").isNotNull())
        .select("mutation_id", "batch", "reason")
    )


def _position(batch: Column, mutation_id: Column, index: Column) -> Column:
    return F.struct(batch.alias("batch"), mutation_id.alias("mutation_id"), index.alias("index"))


def _before_all() -> Column:
    """Position of the stored cells: before every change."""
    return _position(F.lit(-1).cast("bigint"), F.lit(-1).cast("bigint"), F.lit(-1))


def writes(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored cells and put columns as writes with their position in the change order."""
    stored = cells.select(*CELL_COLUMNS, _before_all().alias("pos"))
    puts = valid.where(F.col("op") == "put").select(
        "table_name", "row_key", "family", "batch", "mutation_id",
        epoch_millis(F.col("ts")).alias("version"),
        F.posexplode(F.arrays_zip("columns", "cell_values")).alias("index", "kv"),
    )
    put_cells = puts.select(
        "table_name", "row_key", "family",
        F.col("kv.columns").alias("qualifier"), "version",
        F.col("kv.cell_values").alias("value"),
        _position(F.col("batch"), F.col("mutation_id"), F.col("index")).alias("pos"),
    )
    return stored.unionByName(put_cells)


def row_deletes(valid: DataFrame) -> DataFrame:
    """One row per (table_name, row_key) with the last delete of each kind.

    ``row_pos``: last whole-row delete; ``family_pos``: family -> last family delete;
    ``column_pos``: (family, qualifier) -> last column delete.
    """
    pos = _position(F.col("batch"), F.col("mutation_id"), F.lit(0))
    deletes = valid.where(F.col("op") != "put")
    rows = deletes.where(F.col("op") == "delete_row").select(
        "table_name", "row_key", pos.alias("row_pos"),
        F.lit(None).cast("string").alias("family"), F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).alias("fpos"), F.lit(None).alias("cpos"),
    )
    fams = deletes.where(F.col("op") == "delete_family").select(
        "table_name", "row_key", F.lit(None).alias("row_pos"), "family",
        F.lit(None).cast("string").alias("qualifier"), pos.alias("fpos"), F.lit(None).alias("cpos"),
    )
    cols = deletes.where(F.col("op") == "delete_column").select(
        "table_name", "row_key", F.lit(None).alias("row_pos"), "family",
        F.explode("columns").alias("qualifier"), F.lit(None).alias("fpos"), pos.alias("cpos"),
    )
    pos_type = "struct<batch:bigint,mutation_id:bigint,index:int>"
    union = rows.unionByName(fams).unionByName(cols).select(
        "table_name", "row_key", "family", "qualifier",
        *[F.col(c).cast(pos_type).alias(c) for c in ("row_pos", "fpos", "cpos")],
    )
    # Last delete per key first, so a repeated delete adds nothing to the per-row maps.
    per_family = union.where(F.col("fpos").isNotNull()).groupBy("table_name", "row_key", "family").agg(
        F.max("fpos").alias("fpos")
    )
    per_column = union.where(F.col("cpos").isNotNull()).groupBy(
        "table_name", "row_key", "family", "qualifier"
    ).agg(F.max("cpos").alias("cpos"))
    per_row = union.where(F.col("row_pos").isNotNull()).groupBy("table_name", "row_key").agg(
        F.max("row_pos").alias("row_pos")
    )
    fam_maps = per_family.groupBy("table_name", "row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "fpos"))).alias("family_pos")
    )
    col_maps = per_column.groupBy("table_name", "row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct("family", "qualifier"), F.col("cpos")))
        ).alias("column_pos")
    )
    return per_row.join(fam_maps, ["table_name", "row_key"], "full").join(
        col_maps, ["table_name", "row_key"], "full"
    )


def apply(cells: DataFrame, mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every cell version stored after applying the valid mutations, in order."""
    valid = with_reason(mutations, catalog).where(F.col("reason").isNull())
    last_write = writes(cells, valid).groupBy(*CELL, "version").agg(
        F.max_by("value", "pos").alias("value"), F.max("pos").alias("pos")
    )
    deletes = row_deletes(valid)
    joined = last_write.join(deletes, ["table_name", "row_key"], "left")
    deleted_at = F.greatest(
        F.col("row_pos"),
        F.try_element_at("family_pos", F.col("family")),
        F.try_element_at("column_pos", F.struct("family", "qualifier")),
    )
    return joined.where(deleted_at.isNull() | (F.col("pos") > deleted_at)).select(*CELL_COLUMNS)
