"""Applying a wide-table change log to a store, batch group by batch group.

Each step validates the changes of a run of delivery batches and writes them, each
with its reject reason or none, to a log folder of its own (a repeated step overwrites
the same folder with the same rows), then commits the step and the last applied batch.
A delivery batch may arrive in several steps. A stopped run resumes after the last
applied batch. Compaction folds the committed steps into the tables they change, in one
pass; until then readers can see them applied on the fly with :func:`current_cells`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators import mutations as mut
from quarry.sources.widestore import MUTATION_COLUMNS, MUTATION_SCHEMA, WideStore


def _log(store: WideStore) -> DataFrame:
    schema = f"{MUTATION_SCHEMA}, reason string, step string"
    try:
        return store.spark.read.schema(schema).parquet(f"{store.root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store.spark.createDataFrame([], schema)


def logged_changes(store: WideStore) -> DataFrame:
    """Valid changes logged so far."""
    return _log(store).where(F.col("reason").isNull()).select(*MUTATION_COLUMNS)


def rejected_changes(store: WideStore) -> DataFrame:
    """``mutation_id, batch, reason`` of every change refused so far."""
    return _log(store).where(F.col("reason").isNotNull()).select("mutation_id", "batch", "reason")


def log_batches(store: WideStore, changes: DataFrame, batches: list[int], step: str | None = None) -> None:
    """Validate and log the changes of ``batches``, then record the last one as applied.

    ``step`` names the log folder. Give one where a batch may arrive in parts: a name that
    a repetition of the same part has again, and no other part. By default it is the first
    batch, which suits callers that have whole batches.
    """
    step = step or f"batch-{min(batches)}"
    part = changes.where(F.col("batch").isin(batches))
    checked = mut.with_reason(part, store.catalog())
    (
        checked.select(*MUTATION_COLUMNS, "reason")
        .write.mode("overwrite")
        .parquet(f"{store.root}/log/step={step}")
    )
    m = store.manifest()
    last = max(batches)
    applied = last if m.applied_batch is None else max(m.applied_batch, last)
    steps = m.open_steps if step in m.open_steps else (*m.open_steps, step)
    store.commit(replace(m, applied_batch=applied, open_steps=steps))


def pending_batches(store: WideStore, changes: DataFrame) -> list[int]:
    """Delivery batches not applied yet, in order (one small row per batch)."""
    applied = store.manifest().applied_batch
    todo = changes if applied is None else changes.where(F.col("batch") > applied)
    return [r[0] for r in todo.select("batch").distinct().orderBy("batch").collect()]


def _open_changes(store: WideStore) -> DataFrame:
    """Valid changes of the steps that are not yet folded into the cells."""
    steps = list(store.manifest().open_steps)
    return _log(store).where(F.col("step").isin(steps) & F.col("reason").isNull()).select(*MUTATION_COLUMNS)


def current_cells(store: WideStore, tables: list[str] | None = None) -> DataFrame:
    """Stored cells with the logged but not yet compacted changes applied."""
    cells = store.cells(tables)
    if not store.manifest().open_steps:
        return cells
    changes = _open_changes(store)
    if tables is not None:
        changes = changes.where(F.col("table_name").isin(tables))
    return mut.apply(cells, changes, store.catalog())


def _tables_in(store: WideStore, changes: DataFrame) -> list[str]:
    """Existing tables that the changes name (at most one row per table of the store)."""
    named = changes.where(F.col("table_name").isin(store.table_names())).select("table_name").distinct()
    return sorted(r[0] for r in named.collect())


def compact(store: WideStore) -> None:
    """Fold the logged changes into the cells of the tables they name, and commit the result."""
    m = store.manifest()
    if not m.open_steps:
        return
    folded = replace(m, open_steps=())
    tables = _tables_in(store, _open_changes(store))
    if tables:
        store.replace(current_cells(store, tables), tables, manifest=folded)
    else:
        store.commit(folded)


def apply_change_log(
    store: WideStore, changes: DataFrame, batches_per_step: int | None = None, stop_after_steps: int | None = None
) -> None:
    """Apply every pending batch in order, ``batches_per_step`` at a time, then compact.

    ``stop_after_steps`` stops early (before compaction), as a crash would.
    """
    todo = pending_batches(store, changes)
    step = batches_per_step or max(len(todo), 1)
    for n, i in enumerate(range(0, len(todo), step)):
        if stop_after_steps is not None and n >= stop_after_steps:
            return
        log_batches(store, changes, todo[i : i + step])
    compact(store)


def set_cells(store: WideStore, updates: DataFrame) -> DataFrame:
    """Insert or update single cells: ``table_name, row_key, family, qualifier, version, value``.

    Each update is validated and applied like a one-column put that comes after every
    change logged so far (an equal version of a cell is replaced). Updates are no part of
    the change log and use none of its batch numbers. Returns the refused updates as
    ``mutation_id, batch, reason``, numbered in the order of ``updates``.
    """
    compact(store)
    ranked = updates.withColumn("mutation_id", F.monotonically_increasing_id())
    puts = ranked.select(
        "mutation_id",
        F.lit(0).cast("bigint").alias("batch"),
        F.timestamp_add("MILLISECOND", F.col("version"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        "table_name", F.lit("put").alias("op"), "row_key", "family",
        F.array("qualifier").alias("columns"), F.array("value").alias("cell_values"),
    ).checkpoint(eager=True)
    refused = mut.with_reason(puts, store.catalog()).where(F.col("reason").isNotNull())
    tables = _tables_in(store, puts)
    if tables:
        store.replace(mut.apply(store.cells(tables), puts, store.catalog()), tables)
    return refused.select("mutation_id", "batch", "reason")
