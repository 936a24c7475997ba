"""Turning SQL dump lines and query-log lines into rows, cells and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import sqlvalues as sv
from quarry.functions.logs import entry_fields
from quarry.functions.wide import MAX_VALUE_BYTES, epoch_millis
from quarry.operators.wide import parse_datetime, parse_double

# 64 MiB of file offsets or a million lines per block when attaching lines to anchors.
OFFSET_BLOCK = 1 << 26
LINE_BLOCK = 1 << 20


def attach_to_preceding(
    df: DataFrame, group_cols: list[str], order_col: str, is_anchor: Column, block_size: int
) -> DataFrame:
    """Add ``anchor``: the ``order_col`` of the nearest anchor row at or before each row.

    Rows are windowed per block of ``block_size`` order values, so no task holds a
    whole file; the last anchor of earlier blocks comes from a table with one row per
    block. ``anchor`` is NULL when no anchor precedes the row in its group. A ``_block``
    column already on ``df`` (see :func:`with_block`) is reused.
    """
    rows = df if "_block" in df.columns else with_block(df, order_col, block_size)
    rows = rows.withColumn("_is_anchor", is_anchor)
    keys = [*group_cols, "_block"]
    local = F.max(F.when(F.col("_is_anchor"), F.col(order_col))).over(
        Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    per_block = rows.groupBy(*keys).agg(
        F.max(F.when(F.col("_is_anchor"), F.col(order_col))).alias("_last")
    )
    carry = F.max("_last").over(
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_block.select(*keys, carry.alias("_carry"))
    return (
        rows.withColumn("_local", local)
        .join(carried, keys)
        .withColumn("anchor", F.coalesce("_local", "_carry"))
        .drop("_block", "_local", "_carry", "_is_anchor")
    )


def with_block(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(order_col) / block_size))


# ---------------------------------------------------------------- SQL dumps


def insert_values_raw(dump: DataFrame) -> DataFrame:
    """Positional raw fields of each line's VALUES text: ``dump_file, line_no, pos, field``."""
    lines = dump.where(F.col("line").contains("VALUES")).select(
        "dump_file", "line_no", sv.raw_fields(F.col("line")).alias("f")
    )
    usable = lines.where((F.size("f") > 0) & (F.get(F.col("f"), 0) != ""))
    return usable.select(
        "dump_file", "line_no", F.posexplode(sv.trim_ends(F.col("f"))).alias("pos", "field")
    )


def parse_inserts(lines: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """INSERT statements split into tuples and fields.

    Returns ``keys..., table_name, column_names, tuples, problem`` where ``tuples`` is an
    array of field arrays (each field a struct of value and quoted) and ``problem``
    names why a statement could not be read (NULL when it could).
    """
    text = F.col(text_col)
    p = sv.statement_parts(text)
    parsed = lines.select(
        *keys,
        p["is_insert"].alias("_ok"),
        p["table"].alias("table_name"),
        F.when(p["column_list"].isNotNull(), sv.column_names(p["column_list"])).alias("column_names"),
        p["values"].alias("_values"),
    )
    parsed = parsed.withColumn("_list", sv.tuple_list(F.col("_values")))
    bodies = sv.tuples(F.col("_list"))
    raw = F.transform(bodies, lambda b: F.struct(sv.body_ok(b).alias("ok"), sv.fields(b).alias("f")))
    parsed = parsed.withColumn("_raw", raw)
    all_bodies_ok = F.forall("_raw", lambda t: t.getField("ok"))
    problem = (
        F.when(~F.col("_ok"), "not_an_insert")
        .when(F.col("_list") == "", "unclosed_quote_or_bracket")
        .when(~sv.tail_ok(F.col("_values"), F.col("_list")), "unreadable_after_values")
        .when(~all_bodies_ok, "unclosed_quote_or_bracket")
    )
    typed = F.transform(
        "_raw",
        lambda t: F.transform(
            t.getField("f"),
            lambda f: F.struct(
                sv.field_value(f)["value"].alias("value"), sv.field_value(f)["quoted"].alias("quoted")
            ),
        ),
    )
    return parsed.select(*keys, "table_name", "column_names", typed.alias("tuples"), problem.alias("problem"))


def insert_lines(dump: DataFrame) -> DataFrame:
    """Lines that start with INSERT INTO (any case) after leading white space."""
    return dump.where(F.col("line").rlike(sv.INSERT_START))


def insert_values_typed(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, set_aside): one row per field of every tuple, and unreadable lines."""
    parsed = parse_inserts(insert_lines(dump), ["dump_file", "line_no"])
    good = parsed.where(F.col("problem").isNull())
    values = good.select(
        "dump_file", "line_no", "table_name", F.posexplode("tuples").alias("tuple_no", "t")
    ).select(
        "dump_file", "line_no", "table_name", "tuple_no",
        F.posexplode("t").alias("pos", "v"),
    ).select(
        "dump_file", "line_no", "table_name", "tuple_no", "pos",
        F.col("v.value").alias("value"), F.col("v.quoted").alias("quoted"),
    )
    set_aside = parsed.where(F.col("problem").isNotNull()).select(
        "dump_file", "line_no", F.col("problem").alias("reason")
    )
    return values, set_aside


# Columns of IPTABLE in declaration order, used when an INSERT has no column list.
IPTABLE_COLUMNS = ["project_id", "var_name", "coefs", "pvalues", "tvalues", "std_err", "create_time"]
INTEGER_TEXT = r"^[+-]?\d+\z"


def _named(columns: Column, tuple_values: Column) -> Column:
    return F.map_from_arrays(columns, F.transform(tuple_values, lambda v: v.getField("value")))


def tuple_rows(parsed: DataFrame, keys: list[str], default_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside): one ``values`` map per tuple, keyed by column name.

    Tuples whose size differs from the column list (or ``default_columns``), and
    statements listing a column twice, are set aside with their keys and a reason.
    """
    names = F.coalesce("column_names", F.array(*[F.lit(c) for c in default_columns]))
    rows = parsed.where(F.col("problem").isNull()).select(
        *keys, names.alias("names"), F.posexplode("tuples").alias("tuple_no", "t")
    )
    dup = F.size(F.array_distinct("names")) != F.size("names")
    bad = F.when(dup, "repeated_column").when(F.size("t") != F.size("names"), "wrong_tuple_size")
    rows = rows.withColumn("reason", bad)
    good = rows.where(F.col("reason").isNull()).select(
        *keys, "tuple_no", _named(F.col("names"), F.col("t")).alias("values")
    )
    aside = rows.where(F.col("reason").isNotNull()).select(*keys, "tuple_no", "reason")
    return good, aside


def _get(values: Column, name: str) -> Column:
    return F.try_element_at(values, F.lit(name))


def parse_bigint(col: Column) -> Column:
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def iptable_rows(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside): typed IPTABLE rows from the dump's INSERT statements."""
    parsed = parse_inserts(insert_lines(dump), ["dump_file", "line_no"]).where(
        F.col("table_name") == "IPTABLE"
    )
    good, aside = tuple_rows(parsed, ["dump_file", "line_no"], IPTABLE_COLUMNS)
    v = F.col("values")
    rows = good.select(
        "dump_file", "line_no", "tuple_no",
        parse_bigint(_get(v, "project_id")).alias("project_id"),
        _get(v, "var_name").alias("var_name"),
        *[parse_double(_get(v, c)).alias(c) for c in ("coefs", "pvalues", "tvalues", "std_err")],
        parse_datetime(_get(v, "create_time")).alias("create_time"),
    )
    bad_lines = parsed.where(F.col("problem").isNotNull()).select(
        "dump_file", "line_no", F.lit(None).cast("int").alias("tuple_no"), F.col("problem").alias("reason")
    )
    return rows, aside.unionByName(bad_lines)


def numbered_matches(dump: DataFrame, needle: str, start: int = 0, prefix: str = "") -> DataFrame:
    """Lines containing ``needle`` in (dump_file, line_no) order with gap-free numbers.

    ``seq`` = start + i for the i-th match counted from 0, ``row_key`` = prefix + seq.
    """
    from quarry.operators.ordering import block_positions

    matches = dump.where(F.col("line").contains(needle))
    placed = block_positions(matches, ["dump_file"], "line_no", LINE_BLOCK)
    seq = F.col("pos") + F.lit(start)
    return placed.withColumn("seq", seq.cast("bigint")).withColumn(
        "row_key", F.concat(F.lit(prefix), seq.cast("string"))
    ).drop("pos")


# Qualifiers written per loaded line, from raw fields 0..4 and the last field.
DUMP_QUALIFIERS = ["project_id", "varName", "coefs", "pvalues", "tvalues", "create_time"]


def dump_cells(lines: DataFrame, keep: list[str], number_col: str | None = "seq") -> tuple[DataFrame, DataFrame]:
    """(cells, rejects) of INSERT lines: six cells per line with five or more raw fields.

    ``project_id`` is the first field (with ``number_col`` appended as text when given),
    then fields 1-4 as they are, and ``create_time`` from the last field without the closing
    bracket; quotes stay as data.
    ``keep`` columns are carried to both outputs.
    """
    # The raw split is its own column: lambdas below would otherwise re-split per element.
    lines = lines.withColumn("_raw", sv.raw_fields(F.col("line"))).withColumn("f", sv.trim_ends(F.col("_raw")))
    ok = F.coalesce(F.size("f") >= 5, F.lit(False))
    first = F.get(F.col("f"), 0)
    project = F.concat(first, F.col(number_col).cast("string")) if number_col else first
    values = [project, *[F.get(F.col("_raw"), i) for i in range(1, 5)], F.element_at("f", -1)]
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in zip(DUMP_QUALIFIERS, values)]
    )
    cells = lines.where(ok).select(*keep, F.explode(entries).alias("e")).select(
        *keep, "e.qualifier", "e.value"
    )
    rejects = lines.where(~ok).select(*keep, F.lit("fewer_than_five_fields").alias("reason"))
    return cells, rejects


def create_table_columns(dump: DataFrame) -> DataFrame:
    """Column definitions of multi-line CREATE TABLE statements.

    ``dump_file, line_no`` (of the CREATE line), ``table_name, position, col_name,
    data_type``. A statement runs from its CREATE TABLE line to the line starting with
    ``)``; key and constraint lines are skipped.
    """
    line = F.col("line")
    create_re = r"(?i)^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?(`[^`]+`|[^\s(`]+)"
    is_create = line.rlike(create_re)
    is_end = line.rlike(r"^\s*\)")
    anchored = attach_to_preceding(dump, ["dump_file"], "line_no", is_create | is_end, LINE_BLOCK)
    heads = dump.where(is_create).select(
        "dump_file", F.col("line_no").alias("anchor"),
        F.regexp_replace(F.regexp_extract(line, create_re, 1), "`", "").alias("table_name"),
    )
    col_re = r"^\s*`([^`]+)`\s+([A-Za-z]+(?:\s*\([^)]*\))?(?:\s+unsigned)?)"
    body = anchored.where(~is_create & ~is_end & line.rlike(col_re)).select(
        "dump_file", "anchor", "line_no",
        F.regexp_extract(line, col_re, 1).alias("col_name"),
        F.lower(F.regexp_extract(line, col_re, 2)).alias("data_type"),
    )
    cols = body.join(heads, ["dump_file", "anchor"])
    position = F.row_number().over(Window.partitionBy("dump_file", "anchor").orderBy("line_no"))
    return cols.select(
        "dump_file", F.col("anchor").alias("line_no"), "table_name",
        position.cast("int").alias("position"), "col_name", "data_type",
    )


# ---------------------------------------------------------------- query logs


def log_entries(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, dropped) of query-log lines.

    Entries: ``source_file, byte_offset, event_time, thread_id, command, argument``;
    continuation lines (starting with a space) are appended to the preceding entry of
    their file after a newline. Rows shipped twice count once. Dropped lines come with
    ``source_file, byte_offset, reason``.
    """
    # Copies are dropped first, map side included, so a row shipped any number of times
    # never reaches one task in bulk; the block windows then partition the unique rows.
    lines = with_block(
        log.select("source_file", "byte_offset", "line").dropDuplicates(["source_file", "byte_offset"]),
        "byte_offset", OFFSET_BLOCK,
    )
    f = entry_fields(F.col("line"))
    lines = lines.select("source_file", "byte_offset", "_block", "line", *[c.alias(k) for k, c in f.items()])
    is_cont = ~F.col("is_entry") & F.col("line").startswith(" ")
    anchored = attach_to_preceding(lines, ["source_file"], "byte_offset", F.col("is_entry"), OFFSET_BLOCK)
    conts = anchored.where(is_cont & F.col("anchor").isNotNull())
    joined = conts.groupBy("source_file", F.col("anchor").alias("byte_offset")).agg(
        F.array_sort(F.collect_list(F.struct("byte_offset", "line"))).alias("_parts")
    ).select(
        "source_file", "byte_offset",
        F.array_join(F.transform("_parts", lambda p: p.getField("line")), "\n").alias("_more"),
    )
    entries = (
        anchored.where("is_entry")
        .join(joined, ["source_file", "byte_offset"], "left")
        .select(
            "source_file", "byte_offset", "event_time", "thread_id", "command",
            F.when(F.col("_more").isNull(), F.col("argument"))
            .otherwise(F.concat("argument", F.lit("\n"), "_more")).alias("argument"),
        )
    )
    dropped = anchored.where(~F.col("is_entry") & ~(is_cont & F.col("anchor").isNotNull())).select(
        "source_file", "byte_offset",
        F.when(is_cont, "continuation_without_entry").otherwise("not_an_entry").alias("reason"),
    )
    return entries, dropped


def statement_counts(entries: DataFrame) -> DataFrame:
    """Entries per command and first word of Query statements (upper case)."""
    statement = F.when(
        F.col("command") == "Query", F.upper(F.regexp_extract("argument", r"^\s*(\S*)", 1))
    )
    return entries.groupBy("command", statement.alias("statement")).agg(
        F.count(F.lit(1)).alias("entries")
    )


AGENT_STATUS_TABLE = "his_agent_status"
AGENT_ALARM_TABLE = "his_agent_alarm"
AGENT_STATUS_COLUMNS = [
    "source_file", "byte_offset", "tuple_no", "event_time", "agentname", "sys_cpu", "sys_mem",
    "sys_disk", "net_name", "net_input", "net_output", "ctime",
]


def agent_statements(entries: DataFrame, *tables: str) -> DataFrame:
    """Query entries inserting into one of ``tables``, parsed, with ``reason``.

    ``reason`` is NULL for a statement whose every tuple matches its column list; a
    statement that cannot be parsed, has no column list, repeats a column or has a
    tuple of another size gets the first of these that applies.
    """
    keys = ["source_file", "byte_offset", "event_time"]
    aimed = entries.where(
        (F.col("command") == "Query")
        & F.col("argument").rlike(
            r"(?s)^\s*(?i:INSERT\s+INTO)\s+(`?)(?:" + "|".join(tables) + r")\1(?![\w$])"
        )
    )
    parsed = parse_inserts(aimed, keys, "argument")
    names = F.col("column_names")
    reason = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(names.isNull(), "no_column_list")
        .when(F.size(F.array_distinct(names)) != F.size(names), "repeated_column")
        .when(~F.forall("tuples", lambda t: F.size(t) == F.size(names)), "wrong_tuple_size")
    )
    return parsed.withColumn("reason", reason)


def agent_tuples(entries: DataFrame, *tables: str) -> DataFrame:
    """One row per tuple of the statements inserting into ``tables``, and per unreadable statement.

    ``source_file, byte_offset, event_time, table_name, column_names, reason, tuple_no, t``. A tuple
    has no ``reason``; an unreadable statement has one, and neither ``tuple_no`` nor ``t``.
    """
    statements = agent_statements(entries, *tables)
    # The outer form: Spark would move a filter on the reason before the parsing, and so parse
    # every statement once more inside the filter. Filters on tuple_no stay behind it.
    return statements.select(
        "source_file", "byte_offset", "event_time", "table_name", "column_names", "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("tuples"))).alias("tuple_no", "t"),
    )


def agent_status_rows(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside): typed agent-status rows from logged INSERT statements."""
    return typed_agent_status(agent_tuples(entries, AGENT_STATUS_TABLE))


def typed_agent_status(tuples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside) of the result of :func:`agent_tuples`, which may be kept to parse once for both."""
    good = tuples.where("tuple_no is not null")
    v = _named(F.col("column_names"), F.col("t"))
    rows = good.withColumn("values", v).select(
        "source_file", "byte_offset", F.col("tuple_no").cast("int").alias("tuple_no"), "event_time",
        _get(F.col("values"), "agentname").alias("agentname"),
        *[parse_double(_get(F.col("values"), c)).alias(c) for c in ("sys_cpu", "sys_mem", "sys_disk")],
        _get(F.col("values"), "net_name").alias("net_name"),
        *[parse_double(_get(F.col("values"), c)).alias(c) for c in ("net_input", "net_output")],
        parse_datetime(_get(F.col("values"), "ctime")).alias("ctime"),
    )
    unreadable = F.when(F.col("tuple_no").isNull(), F.col("reason")).isNotNull()
    return rows, tuples.where(unreadable).select("source_file", "byte_offset", "reason")


def agent_reports_and_alarms(entries: DataFrame) -> DataFrame:
    """Status reports and alarms of agents in one table, from one pass over the entries.

    ``is_alarm, source_file, byte_offset, tuple_no, event_time, agentname``, then ``level, msg`` of
    alarms and ``sys_cpu, sys_mem, sys_disk`` of reports; the other kind has NULL there.
    """
    tuples = agent_tuples(entries, AGENT_STATUS_TABLE, AGENT_ALARM_TABLE).where("tuple_no is not null")
    tuples = tuples.withColumn("values", _named(F.col("column_names"), F.col("t")))
    is_alarm = F.col("table_name") == AGENT_ALARM_TABLE
    return tuples.select(
        is_alarm.alias("is_alarm"), "source_file", "byte_offset", F.col("tuple_no").cast("int").alias("tuple_no"), "event_time",
        _get(F.col("values"), "agentname").alias("agentname"),
        *[F.when(is_alarm, _get(F.col("values"), c)).alias(c) for c in ("level", "msg")],
        *[F.when(~is_alarm, parse_double(_get(F.col("values"), c))).alias(c) for c in ("sys_cpu", "sys_mem", "sys_disk")],
    )


def latest_agent_status(rows: DataFrame) -> DataFrame:
    """Per agent, the row with the greatest ctime (ties: event_time, then position)."""
    order = F.struct("ctime", "event_time", "source_file", "byte_offset", "tuple_no")
    picked = rows.where(F.col("agentname").isNotNull() & F.col("ctime").isNotNull()).groupBy(
        "agentname"
    ).agg(F.max_by(F.struct(*AGENT_STATUS_COLUMNS), order).alias("r"))
    return picked.select(
        "agentname", "r.ctime", "r.event_time", "r.sys_cpu", "r.sys_mem", "r.sys_disk",
        "r.net_name", "r.net_input", "r.net_output",
    )


def cpu_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per agent: exact row count and approximate p50, p90, p99 of sys_cpu.

    ``percentile_approx`` keeps a mergeable summary per task, so a hot agent is no
    bigger than any other; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("sys_cpu", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("agentname").isNotNull() & F.col("sys_cpu").isNotNull())
        .groupBy("agentname")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("agentname", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def hourly_agent_status(rows: DataFrame) -> DataFrame:
    """Per agent and hour of report time: reports, mean and peak CPU, memory and disk use,
    and total network input and output. Rows without agent or report time are left out."""
    t = F.col("ctime")
    hour = F.try_make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    kept = rows.where(F.col("agentname").isNotNull() & t.isNotNull())
    return kept.groupBy("agentname", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[f(c).alias(f"{name}_{c}") for c in ("sys_cpu", "sys_mem", "sys_disk")
          for name, f in (("avg", F.avg), ("max", F.max))],
        F.sum("net_input").alias("net_input"),
        F.sum("net_output").alias("net_output"),
    )


AGENT_WIDE_TABLE = "agent_status"
# The columns that a report writes to each family of the wide table.
AGENT_WIDE_FAMILIES = {
    "m": ["sys_cpu", "sys_mem", "sys_disk", "ctime"],
    "n": ["net_name", "net_input", "net_output", "ctime"],
}


def agent_status_puts(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, refused): logged status reports as writes to the wide table of agents.

    A report makes one put for each family, keyed by agent name, at its entry's time in epoch
    milliseconds. Values stay text. A put is refused whole if the agent's name or one of its values
    is missing or a value is too large; the report's other put still counts. Both results carry
    ``source_file, byte_offset, tuple_no``.
    """
    place = ["source_file", "byte_offset", "tuple_no"]
    reports = agent_tuples(entries, AGENT_STATUS_TABLE).where("tuple_no is not null")
    reports = reports.withColumn("values", _named(F.col("column_names"), F.col("t")))
    puts = F.array(*[
        F.struct(F.lit(family).alias("family"), F.array(*[
            F.struct(F.lit(c).alias("qualifier"), _get(F.col("values"), c).alias("value")) for c in columns
        ]).alias("entries"))
        for family, columns in AGENT_WIDE_FAMILIES.items()
    ])
    # Stored once: both results need every report parsed.
    judged = reports.select(
        *place, epoch_millis(F.col("event_time")).alias("version"), _get(F.col("values"), "agentname").alias("row_key"),
        F.explode(puts).alias("put"),
    ).select(*place, "version", "row_key", "put.*")
    judged = judged.withColumn(
        "reason",
        F.when(F.coalesce("row_key", F.lit("")) == "", "no_agent_name")
        .when(F.exists("entries", lambda e: e["value"].isNull()), "missing_value")
        .when(F.exists("entries", lambda e: F.octet_length(e["value"]) > MAX_VALUE_BYTES), "value_too_large"),
    ).checkpoint()
    cells = judged.where("reason is null").select(
        F.lit(AGENT_WIDE_TABLE).alias("table_name"), "row_key", "family", F.explode("entries").alias("e"), "version", *place
    ).select("table_name", "row_key", "family", "e.qualifier", "version", "e.value", *place)
    return cells, judged.where("reason is not null").select(*place, "family", "row_key", "reason")
