"""Reads over versioned wide-column cells.

``cells`` is a long DataFrame ``table_name, row_key, family, qualifier, version, value``.
Row filters run on the cells before any aggregation so they reach the Parquet scan;
rows are folded into maps only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.wide import CELL, CELL_COLUMNS, is_blank, lower_each, render_entries


def latest(cells: DataFrame) -> DataFrame:
    """Newest version of every cell: one row per cell with its version and value."""
    return cells.groupBy(*CELL).agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    ).select(*CELL_COLUMNS)


def row_entries(cells: DataFrame, keys: tuple[str, ...] = ("table_name", "row_key")) -> DataFrame:
    """One row per (row, qualifier): the latest value, the greatest family winning clashes."""
    return cells.groupBy(*keys, "qualifier").agg(
        F.max_by("value", F.struct("family", "version")).alias("value")
    )


def fold_rows(entries: DataFrame, keys: tuple[str, ...] = ("table_name", "row_key")) -> DataFrame:
    """``keys..., entries``: each row's (key, value) pairs sorted by qualifier bytes."""
    return entries.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("qualifier").alias("key"), F.col("value").alias("value")))
        ).alias("entries")
    )


def assemble_rows(cells: DataFrame) -> DataFrame:
    """Every row folded into a qualifier -> latest value map: ``table_name, row_key, columns``."""
    folded = fold_rows(row_entries(cells))
    return folded.select("table_name", "row_key", F.map_from_entries("entries").alias("columns"))


def render_rows(cells: DataFrame) -> DataFrame:
    """Every row rendered as ``{q=v, q=v}``, qualifiers in byte order."""
    folded = fold_rows(row_entries(cells))
    return folded.select("table_name", "row_key", render_entries(F.col("entries")).alias("rendered"))


def table_cells(cells: DataFrame, table: str) -> DataFrame:
    return cells.where(F.col("table_name") == table)


def scan(cells: DataFrame, table: str) -> DataFrame:
    """Latest value of every cell of one table, in row key, family, qualifier order."""
    return (
        latest(table_cells(cells, table))
        .select("row_key", "family", "qualifier", "value")
        .orderBy("row_key", "family", "qualifier")
    )


def key_range(cells: DataFrame, table: str, start: str | None, stop: str | None) -> DataFrame:
    """Rows with ``start <= row_key < stop``; a blank bound selects every row."""
    rows = table_cells(cells, table)
    if not (is_blank(start) or is_blank(stop)):
        rows = rows.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    return assemble_rows(rows)


def key_prefix(cells: DataFrame, table: str, prefix: str | None) -> DataFrame:
    rows = table_cells(cells, table)
    if not is_blank(prefix):
        rows = rows.where(F.col("row_key").startswith(prefix))
    return assemble_rows(rows)


def column_prefix(cells: DataFrame, table: str, prefix: str | None) -> DataFrame:
    rows = table_cells(cells, table)
    if not is_blank(prefix):
        rows = rows.where(F.col("qualifier").startswith(prefix))
    return assemble_rows(rows)


def key_contains(cells: DataFrame, table: str, keyword: str | None) -> DataFrame:
    """Rows whose lower-cased key contains the lower-cased keyword."""
    rows = table_cells(cells, table)
    if not is_blank(keyword):
        rows = rows.where(lower_each(F.col("row_key")).contains(lower_each(F.lit(keyword))))
    return assemble_rows(rows)


def column_contains(cells: DataFrame, table: str, keyword: str | None) -> DataFrame:
    """Cells whose lower-cased qualifier contains the lower-cased keyword, folded into rows."""
    rows = table_cells(cells, table)
    if not is_blank(keyword):
        rows = rows.where(lower_each(F.col("qualifier")).contains(lower_each(F.lit(keyword))))
    return assemble_rows(rows)


def get_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Whole-row or whole-family lookups: ``request_id, columns`` (empty map if nothing).

    ``requests`` has ``request_id, table_name, row_key, family`` (NULL family = all). Cells are
    reduced to their newest version where they are read, so a row with millions of versions never
    meets one task whole. A row, or family of a row, is folded once, however many requests name it.
    """
    req = requests.select("request_id", "table_name", "row_key", F.col("family").alias("want_family"))
    row = ["table_name", "row_key"]
    wanted = latest(cells).join(req.select(*row).distinct(), row, "left_semi")
    # Each cell shows in its whole row (no wanted family) and in its own family.
    shown = wanted.withColumn("want_family", F.explode(F.array(F.lit(None).cast("string"), "family")))
    scope = (*row, "want_family")
    folded = fold_rows(row_entries(shown, scope), scope).select(
        *row, F.col("want_family").alias("_family"), F.map_from_entries("entries").alias("columns")
    )
    r, f = req.alias("r"), folded.alias("f")
    same = [F.col(f"r.{c}") == F.col(f"f.{c}") for c in row]
    same.append(F.col("want_family").eqNullSafe(F.col("_family")))
    empty = F.create_map().cast("map<string,string>")
    return r.join(f, same, "left").select("request_id", F.coalesce("columns", empty).alias("columns"))


def get_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Single-cell lookups: ``request_id, value`` (NULL when the cell does not exist)."""
    return requests.select("request_id", *CELL).join(latest(cells), CELL, "left").select("request_id", "value")


def versions(cells: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Up to min(n, max_versions) newest versions of requested cells, newest first.

    ``requests`` has ``request_id, table_name, row_key, family, qualifier, n_versions``;
    ``catalog`` has ``table_name, max_versions``. Each cell is ranked once, however many requests
    name it, and keeps only its newest versions before it meets them.
    """
    req = requests.join(F.broadcast(catalog.select("table_name", "max_versions")), "table_name").select(
        "request_id", *CELL,
        F.least(F.coalesce("n_versions", F.lit(1)), F.col("max_versions")).alias("cap"),
    )
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("version")))
    newest = cells.withColumn("version_rank", rank).where(F.col("version_rank") <= most_versions(catalog))
    return (
        newest.join(req, CELL)
        .where(F.col("version_rank") <= F.col("cap"))
        .select("request_id", "version_rank", "version", "value")
    )


def most_versions(catalog: DataFrame) -> int:
    """The largest max_versions of any table (catalog metadata, one row per table).

    Used as a constant bound on per-cell ranks, so Spark keeps only that many versions
    per cell in each task before shuffling: a cell with millions of versions never
    reaches one task whole.
    """
    found = catalog.agg(F.max("max_versions")).first()[0]
    return max(int(found or 1), 1)


def prune_versions(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep each cell's newest ``max_versions`` versions (the table's own setting)."""
    limits = F.broadcast(catalog.select("table_name", "max_versions"))
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("version")))
    return (
        cells.join(limits, "table_name")
        .withColumn("_rank", rank)
        .where((F.col("_rank") <= most_versions(catalog)) & (F.col("_rank") <= F.col("max_versions")))
        .select(*CELL_COLUMNS)
    )


def row_counts(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog table: distinct row keys and distinct cells (zeros for empty tables)."""
    per_row = cells.groupBy("table_name", "row_key").agg(
        F.count_distinct("family", "qualifier").alias("cells")
    )
    per_table = per_row.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("cells").alias("cells")
    )
    return catalog.select("table_name").join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("row_keys", F.lit(0)).cast("bigint").alias("row_keys"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
    )


def table_stats(cells: DataFrame) -> DataFrame:
    """Per (table, family): row keys, cells, stored versions, value bytes, most versions."""
    per_cell = cells.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
    )
    per_row = per_cell.groupBy("table_name", "family", "row_key").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("versions").alias("versions"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("versions").alias("max_cell_versions"),
    )
    return per_row.groupBy("table_name", "family").agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("cells").cast("bigint").alias("cells"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
        F.max("max_cell_versions").cast("bigint").alias("max_cell_versions"),
    )


DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_double(col) -> F.Column:
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def parse_datetime(col) -> F.Column:
    g = [F.regexp_extract(col, DATETIME_TEXT, i).try_cast("int") for i in range(1, 7)]
    return F.when(col.rlike(DATETIME_TEXT) & (g[5] < 60), F.try_make_timestamp_ntz(*g))


def pivot_rows(cells: DataFrame, table: str, family: str, qualifiers: list[str]) -> DataFrame:
    """Latest values of the named qualifiers as columns, one row per row key.

    Every row key with a cell in the family gets a row; absent qualifiers are NULL.
    """
    rows = latest(cells.where((F.col("table_name") == table) & (F.col("family") == family)))
    return rows.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )
