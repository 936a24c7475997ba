"""Sessions, reporting gaps, alarms and disk trends found in the entries of a database query log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequences import hour_number, running_extreme

FIRST_WORD = r"^[ \t\r\n]*([^ \t\r\n]*)"
MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS
SLOWEST_GROWTH = 0.001  # percent a day; a disk that fills more slowly has no forecast


def sessions(entries: DataFrame) -> DataFrame:
    """Connect-to-Quit sessions of every thread.

    ``entries`` are those of :func:`quarry.operators.ingest.log_entries`, ordered by time and then
    by place in the log. A Connect opens a session. It ends with the thread's next Quit, or before
    its next Connect, or at the end of the log; entries outside a session are ignored. Returns
    ``source_file, byte_offset`` of the Connect, ``thread_id, connection, connect_time, quit_time,
    duration_seconds, queries`` and ``statements``: the number of queries by their first word.
    """
    is_connect, is_query = F.col("command") == "Connect", F.col("command") == "Query"
    order = ["event_time", "source_file", "byte_offset"]
    narrow = entries.select(
        "thread_id", *order, "command", F.when(is_connect, F.col("argument")).alias("connection"),
        F.when(is_query, F.upper(F.regexp_extract("argument", FIRST_WORD, 1))).alias("statement"),
    ).where(F.col("command").isin("Connect", "Quit", "Query")).checkpoint()
    mark = F.struct(*order, is_connect.alias("opens"))
    marked = running_extreme(
        narrow, ["thread_id"], order, hour_number(F.col("event_time")), F.when(~is_query, mark), "last"
    )
    session = F.when(is_connect, F.struct(*order)).when(F.col("last.opens"), F.struct(*[F.col(f"last.{c}") for c in order]))
    # First by statement, so that a session of any length sends a few rows only.
    parts = marked.withColumn("session", session).where("session is not null").groupBy("thread_id", "session", "statement").agg(
        F.count("statement").alias("n"), F.max("connection").alias("connection"),
        F.max(F.when(F.col("command") == "Quit", F.col("event_time"))).alias("quit_time"),
    )
    named = F.when(F.col("statement").isNotNull(), F.struct("statement", "n"))
    start, end = F.col("session.event_time"), F.col("quit_time")
    return parts.groupBy("thread_id", "session").agg(
        F.max("connection").alias("connection"), F.max("quit_time").alias("quit_time"), F.sum("n").alias("queries"),
        F.map_from_entries(F.collect_list(named)).alias("statements"),
    ).select(
        "session.source_file", "session.byte_offset", "thread_id", "connection", start.alias("connect_time"), "quit_time",
        (F.timestamp_diff("MICROSECOND", start, end) / MICROS).alias("duration_seconds"), "queries", "statements",
    )


def outages(reports: DataFrame, log_end: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Times in which an agent sent no report for more than ``gap_seconds``.

    ``reports`` has ``agentname, event_time``; rows without an agent are left out and repeated
    times count once. ``log_end`` is one row with ``log_end``, up to which silence counts. Returns
    ``agentname, last_seen, back_at`` (NULL if the agent is still silent) and ``silent_seconds``.
    """
    times = reports.where("agentname is not null").select("agentname", "event_time").distinct().checkpoint()
    gaps = running_extreme(
        times, ["agentname"], ["event_time"], hour_number(F.col("event_time")), F.col("event_time"), "last_seen"
    ).select("agentname", "last_seen", F.col("event_time").alias("back_at"), F.col("event_time").alias("until"))
    last = times.groupBy("agentname").agg(F.max("event_time").alias("last_seen")).crossJoin(F.broadcast(log_end)).select(
        "agentname", "last_seen", F.lit(None).cast("timestamp_ntz").alias("back_at"), F.col("log_end").alias("until")
    )
    silent = F.timestamp_diff("MICROSECOND", F.col("last_seen"), F.col("until"))
    return gaps.unionByName(last).withColumn("micros", silent).where(F.col("micros") > gap_seconds * MICROS).select(
        "agentname", "last_seen", "back_at", F.floor(F.col("micros") / MICROS).cast("bigint").alias("silent_seconds")
    )


def alarm_context(rows: DataFrame) -> DataFrame:
    """Every alarm with its agent's last status report at or before it.

    ``rows`` are those of :func:`quarry.operators.ingest.agent_reports_and_alarms`. Of reports at the
    same time, the last by place in the log counts. An alarm without such a report, or without an
    agent, keeps NULL in ``status_time, sys_cpu, sys_mem, sys_disk``.
    """
    place, load = ["source_file", "byte_offset", "tuple_no"], ["sys_cpu", "sys_mem", "sys_disk"]
    # Rows of unknown agents have no neighbours to look for, and would all share one key.
    rows = rows.where("is_alarm or agentname is not null").checkpoint()
    report = F.when(~F.col("is_alarm"), F.struct("event_time", *place, *load))
    known = running_extreme(
        rows.where("agentname is not null"), ["agentname"], ["event_time", "is_alarm"],
        hour_number(F.col("event_time")), report, "report",
    )
    unknown = rows.where("agentname is null").withColumn("report", F.lit(None).cast(known.schema["report"].dataType))
    return known.where("is_alarm").unionByName(unknown).select(
        *place, F.col("event_time").alias("alarm_time"), "agentname", "level", "msg",
        F.col("report.event_time").alias("status_time"), *[F.col(f"report.{c}").alias(c) for c in load],
    )


def disk_forecast(reports: DataFrame) -> DataFrame:
    """When each agent's disk is full if its use keeps growing along its least-squares line.

    ``reports`` has ``agentname, event_time, sys_disk`` (percent in use); rows without an agent or a
    value are left out, and so are agents seen at one time only. ``days_left`` is 0 for a disk that is
    full already, and NULL for one that does not fill up.
    """
    known = reports.where("agentname is not null and sys_disk is not null").select("agentname", "event_time", "sys_disk").checkpoint()
    last = known.groupBy("agentname").agg(F.max("event_time").alias("last_report"))
    # Days are counted from the agent's last report: small numbers keep the sums exact, and the
    # line's value there is its intercept.
    days = F.timestamp_diff("MICROSECOND", F.col("last_report"), F.col("event_time")) / DAY_MICROS
    lines = known.join(last, "agentname").withColumn("day", days).groupBy("agentname").agg(
        F.count(F.lit(1)).alias("reports"), F.max("last_report").alias("last_report"), F.min("day").alias("first_day"),
        F.round(F.regr_slope("sys_disk", "day"), 6).alias("percent_per_day"),
        F.round(F.regr_intercept("sys_disk", "day"), 6).alias("disk_now"),
    )
    left = (
        F.when(F.col("disk_now") >= 100, 0.0)
        .when(F.col("percent_per_day") >= SLOWEST_GROWTH, (100 - F.col("disk_now")) / F.col("percent_per_day"))
    )
    return lines.where("first_day < 0").select(
        "agentname", "reports", "last_report", "percent_per_day", "disk_now", left.alias("days_left")
    )
