"""Service-log operators: header parsing, lateness, level counts and templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.logs import HEADER_HEAD, header_fields, non_header_reason
from quarry.operators.sequences import running_extreme

HEADER_COLUMNS = ["line_id", "host", "log_time", "level", "thread", "component", "message"]


def parse_headers(log: DataFrame) -> DataFrame:
    """Header lines split into ``log_time, level, thread, component, message``."""
    f = header_fields(F.col("line"))
    return (
        log.select(
            "line_id", "host", "received_at",
            *[c.alias(name) for name, c in f.items()],
        )
        .where("is_header")
        .drop("is_header")
    )


def header_rejects(log: DataFrame) -> DataFrame:
    """Lines that are not header lines: ``line_id, reason``."""
    return log.select("line_id", non_header_reason(F.col("line")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def late_lines(headers: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per (host, day of log time): headers, late ones, and the largest delay in seconds."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("log_time"), F.col("received_at"))
    rows = headers.select(
        "host", F.to_date("log_time").alias("day"), delay_us.alias("delay_us")
    )
    max_us = F.max("delay_us")
    return rows.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("headers"),
        F.count_if(F.col("delay_us") > late_after_seconds * 1_000_000).alias("late"),
        # floor division that also rounds negative delays down
        ((max_us - F.pmod(max_us, F.lit(1_000_000))) / 1_000_000).cast("bigint").alias(
            "max_delay_seconds"
        ),
    )


def level_counts(headers: DataFrame) -> DataFrame:
    """Header lines per host, level and hour of log time."""
    t = F.col("log_time")
    # Built from the parts of the written time, so the session time zone plays no role.
    hour = F.try_make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )
    return (
        headers.select("host", "level", hour.alias("hour"))
        .groupBy("host", "level", "hour")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# Masks applied in order to turn a message into its template: quoted text, then any
# token holding a digit (ids, numbers, addresses, host names with numbers).
TEMPLATE_MASKS = [
    (r"'[^']*'", "'<*>'"),
    (r'"[^"]*"', '"<*>"'),
    (r"[^\s=:,()\[\]]*\d[^\s=:,()\[\]]*", "<*>"),
]


def mask_message(message):
    out = message
    for pattern, repl in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, repl)
    return out


def log_templates(headers: DataFrame) -> DataFrame:
    """Messages grouped into templates: ``level, component, template, lines, hosts, example_line_id``.

    Variable parts are masked with built-in regular expressions, so grouping is an
    ordinary partial-then-final aggregate whatever the number of lines per template.
    """
    templated = headers.select(
        "line_id", "host", "level", "component", mask_message(F.col("message")).alias("template")
    )
    return templated.groupBy("level", "component", "template").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("host").alias("hosts"),
        F.min("line_id").alias("example_line_id"),
    )


# A maximal run of name characters that has a dot and ends in Exception or Error.
EXCEPTION_NAME = r"(?<![A-Za-z0-9_$.])[A-Za-z0-9_$]*+\.[A-Za-z0-9_$.]*(?:Exception|Error)(?![A-Za-z0-9_$.])"
LINE_BLOCK = 1 << 20  # line numbers looked at together


def _names_exception(line: Column) -> Column:
    """Whether a line that is no stack frame has an exception name; the cheap tests come first."""
    return (line.contains("Exception") | line.contains("Error")) & ~line.rlike(r"^[ \t]+at ") & line.rlike(EXCEPTION_NAME)


def _last_exception(text: Column) -> Column:
    """The last exception name in a text, or NULL."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(f"({EXCEPTION_NAME})"), F.lit(0)), F.lit(-1))


def exception_report(log: DataFrame) -> DataFrame:
    """How often, where and when each component's events ended in which exception.

    An event is a header line and the lines up to the next one of its file, in the order of
    (line_no, line_id). Its exception is the last one named in it, stack frames left out.
    Returns ``component, exception, events, hosts, first_seen, last_seen``. Only names and
    positions are shuffled, never lines.
    """
    f, line = header_fields(F.col("line")), F.col("line")
    # Lines are chosen by their text as it is, and only then taken apart: a filter on the parsed
    # fields would parse every line once more, and few lines name an exception.
    named = _names_exception(line)
    text = F.when(f["is_header"], f["message"]).otherwise(line)
    lines = log.where(line.rlike(HEADER_HEAD) | named).select(
        "host", "path", "line_no", "line_id", f["is_header"].alias("is_header"),
        F.when(named, _last_exception(text)).alias("exception"),
        F.when(f["is_header"], F.struct(f["log_time"].alias("log_time"), f["component"].alias("component"))).alias("header"),
    )
    header = F.when(F.col("is_header"), F.struct("line_no", "line_id"))
    order = ["line_no", "line_id"]
    placed = running_extreme(
        lines, ["host", "path"], order, F.floor(F.col("line_no") / LINE_BLOCK), header, "event", inclusive=True
    )
    events = placed.where("event is not null").groupBy("host", "path", "event").agg(
        F.max("header").alias("header"),
        F.max(F.when(F.col("exception").isNotNull(), F.struct(*order, "exception")))["exception"].alias("exception"),
    )
    return events.where("exception is not null").groupBy("header.component", "exception").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("host").alias("hosts"),
        F.min("header.log_time").alias("first_seen"), F.max("header.log_time").alias("last_seen"),
    )


def error_bursts(headers: DataFrame, multiple: float = 2.0, window: str = "10 minutes") -> DataFrame:
    """Windows of log time with more than ``multiple`` times the errors of the host's median window.

    Windows without errors don't count for the median. Returns ``host, window_start, errors,
    median_errors``. Lines are counted first, so the medians are taken over one row per window.
    """
    errors = headers.where(F.col("level") == "ERROR")
    counts = errors.groupBy("host", F.window("log_time", window)["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    medians = counts.groupBy("host").agg(F.median("errors").alias("median_errors"))
    return counts.join(medians, "host").where(F.col("errors") > multiple * F.col("median_errors")).select(
        "host", "window_start", "errors", "median_errors"
    )
