"""Ingestion jobs: SQL dump lines and database query-log lines into rows and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import ingest, managed, querylog, wide
from quarry.operators.ordering import global_positions
from quarry.plans.widestore import open_store
from quarry.sources.tables import read_table, spread
from quarry.workspace import new_workspace


def _dump(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_table(spark, source_dir, "sql_dump"))


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_table(spark, source_dir, "general_log"))


# ---------------------------------------------------------------- SQL dumps


def insert_values_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.insert_values_raw(_dump(spark, source_dir))


def insert_values_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.insert_values_typed(_dump(spark, source_dir))[0]


def insert_values_set_aside(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.insert_values_typed(_dump(spark, source_dir))[1]


def dump_iptable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed IPTABLE rows saved as a managed table (tuples of the wrong size set aside)."""
    ws = new_workspace(spark, "iptable")
    rows, aside = ingest.iptable_rows(_dump(spark, source_dir))
    managed.save_table(rows, ws.database, "iptable")
    managed.save_table(aside, ws.database, "iptable_set_aside")
    return spark.table(ws.table("iptable"))


def dump_create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.create_table_columns(_dump(spark, source_dir))


def sequential_keys(spark: SparkSession, source_dir: str, start: int = 0, prefix: str = "") -> DataFrame:
    numbered = ingest.numbered_matches(_dump(spark, source_dir), "INSERT INTO IPTABLE", start, prefix)
    return numbered.select("dump_file", "line_no", "seq", "row_key")


def load_dump_to_wide(
    spark: SparkSession, source_dir: str, table: str = "table1", family: str = "info", version: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Write numbered IPTABLE insert lines as cells of ``table``; returns (cells, rejects)."""
    numbered = ingest.numbered_matches(_dump(spark, source_dir), "INSERT INTO IPTABLE")
    cells, rejects = ingest.dump_cells(numbered, ["dump_file", "line_no", "seq", "row_key"])
    store = open_store(spark, source_dir, "dumpwide", with_cells=False)
    store.append(
        cells.select(
            F.lit(table).alias("table_name"), "row_key", F.lit(family).alias("family"),
            "qualifier", F.lit(version).cast("bigint").alias("version"), "value",
        ),
        [table],
    )
    stored = store.cells([table]).where(F.col("family") == family)
    return stored.select("row_key", "qualifier", "value"), rejects


def dump_to_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dump_to_wide(spark, source_dir)[0]


# ---------------------------------------------------------------- query logs


def general_log_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.log_entries(_log(spark, source_dir))[0]


def general_log_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.log_entries(_log(spark, source_dir))[1]


def query_log_statement_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.statement_counts(ingest.log_entries(_log(spark, source_dir))[0])


def agent_status(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return ingest.agent_status_rows(ingest.log_entries(_log(spark, source_dir))[0])


AGENT_STATUS_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in [
            ("source_file", "string"), ("byte_offset", "long"), ("tuple_no", "integer"),
            ("event_time", "timestamp_ntz"), ("agentname", "string"), ("sys_cpu", "double"),
            ("sys_mem", "double"), ("sys_disk", "double"), ("net_name", "string"),
            ("net_input", "double"), ("net_output", "double"), ("ctime", "timestamp_ntz"),
        ]
    ],
})
AGENT_STATUS_KEY = ["source_file", "byte_offset", "tuple_no"]
SET_ASIDE_KEY = ["source_file", "byte_offset"]


def ingest_agent_status(spark: SparkSession, rows: DataFrame, database: str, table: str = "agent_status") -> None:
    """Append rows not stored yet (by source_file, byte_offset, tuple_no) to a managed table."""
    managed.create_table(spark, database, table, AGENT_STATUS_SCHEMA)
    _append_new(spark, rows, database, table, AGENT_STATUS_KEY)


def ingest_set_aside(spark: SparkSession, aside: DataFrame, database: str, table: str = "agent_status_set_aside") -> None:
    """Append unreadable statements not stored yet, with the reason, to a managed table."""
    managed.create_table(spark, database, table, aside.schema)
    _append_new(spark, aside, database, table, SET_ASIDE_KEY)


def _append_new(spark: SparkSession, rows: DataFrame, database: str, table: str, key: list[str]) -> None:
    stored = spark.table(managed.qualified(database, table)).select(*key)
    new = rows.join(stored, key, "left_anti")
    # Cut the lineage to the table before writing into it.
    managed.append(spark, new.checkpoint(eager=True), database, table)


def agent_status_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed agent-status rows appended once to a managed table; set-aside statements kept."""
    ws = new_workspace(spark, "agentstatus")
    rows, aside = agent_status(spark, source_dir)
    ingest_agent_status(spark, rows, ws.database)
    managed.save_table(aside, ws.database, "agent_status_set_aside")
    return spark.table(ws.table("agent_status"))


def agent_status_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.latest_agent_status(agent_status(spark, source_dir)[0])


def approx_agent_cpu_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.cpu_quantiles(agent_status(spark, source_dir)[0])


def query_log_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connect-to-Quit sessions of every database thread."""
    return querylog.sessions(ingest.log_entries(_log(spark, source_dir))[0])


def agent_outages(spark: SparkSession, source_dir: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Times in which a monitored agent sent no status report."""
    entries = ingest.log_entries(_log(spark, source_dir))[0]
    reports = ingest.agent_status_rows(entries)[0]
    return querylog.outages(reports, entries.agg(F.max("event_time").alias("log_end")), gap_seconds)


# Row key and family the replayed statements are written to.
REPLAY_ROW_KEY = "66804_00000"
REPLAY_FAMILY = "f"


def agent_alarm_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load under which each alarm was raised: its agent's last status report before it."""
    return querylog.alarm_context(ingest.agent_reports_and_alarms(ingest.log_entries(_log(spark, source_dir))[0]))


def agent_disk_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each monitored agent's disk will be full if its use keeps growing as logged."""
    return querylog.disk_forecast(agent_status(spark, source_dir)[0])


def line_versions(log: DataFrame) -> DataFrame:
    """``version``: a number growing with (source_file bytes, byte_offset).

    Files are ranked over the distinct file names (one row per file), and the rank
    is placed above 40 bits of byte offset.
    """
    files = log.select("source_file").distinct()
    ranked = files.select("source_file", F.dense_rank().over(Window.orderBy("source_file")).alias("_file"))
    return log.join(ranked, "source_file").withColumn(
        "version", F.shiftleft(F.col("_file").cast("bigint"), 40) + F.col("byte_offset")
    ).drop("_file")


def query_log_latest(spark: SparkSession, source_dir: str, table: str = "test_base") -> DataFrame:
    """Replay logged agent-status INSERT lines onto one fixed key; the last line wins."""
    lines = _log(spark, source_dir).where(F.col("line").contains("INSERT INTO his_agent_status"))
    # A line shipped twice is one version.
    lines = lines.dropDuplicates(["source_file", "byte_offset"])
    versioned = line_versions(lines).withColumn("row_key", F.lit(REPLAY_ROW_KEY))
    with_version, _ = ingest.dump_cells(
        versioned, ["source_file", "byte_offset", "version", "row_key"], number_col=None
    )
    store = open_store(spark, source_dir, "replay", with_cells=False)
    store.append(
        with_version.select(
            F.lit(table).alias("table_name"), "row_key", F.lit(REPLAY_FAMILY).alias("family"),
            "qualifier", "version", "value",
        ),
        [table],
    )
    latest = wide.latest(store.cells([table]).where(F.col("row_key") == REPLAY_ROW_KEY))
    return latest.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in ingest.DUMP_QUALIFIERS]
    )


def wide_filter_copy(
    spark: SparkSession, source_dir: str, source: str = "table1", target: str = "test_base",
    family: str = "info", version: int = 1,
) -> DataFrame:
    """Copy rows of ``source`` whose rendered text has a comma into ``target`` under new keys.

    Kept rows are numbered 1, 2, ... in byte order of their source key; the new key is
    '1' followed by that number, with one cell ``value`` holding the rendered row.
    """
    cells = read_table(spark, source_dir, "cells").where(F.col("table_name") == source)
    rendered = wide.render_rows(cells).where(F.col("rendered").contains(","))
    placed = global_positions(rendered.select("row_key", "rendered"), ["row_key"])
    copies = placed.select(
        F.concat(F.lit("1"), (F.col("pos") + 1).cast("string")).alias("row_key"),
        F.lit("value").alias("qualifier"),
        F.col("rendered").alias("value"),
    )
    store = open_store(spark, source_dir, "filtercopy", with_cells=False)
    store.append(
        copies.select(
            F.lit(target).alias("table_name"), "row_key", F.lit(family).alias("family"),
            "qualifier", F.lit(version).cast("bigint").alias("version"), "value",
        ),
        [target],
    )
    return store.cells([target]).select("row_key", "qualifier", "value")


# Reference SQL (DuckDB dialect) for the jobs above that SQL states simply; the tests
# compare with it. Raw fields follow String.split(","): trailing empty fields dropped.
_RAW = r"""
WITH l AS (
  SELECT *, substr(string_split(line, 'VALUES')[2], 2) AS t FROM {src}),
f AS (
  SELECT *, CASE WHEN t IS NULL THEN NULL
                 WHEN t = '' THEN ['']
                 WHEN regexp_matches(t, '^,+$') THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS raw
  FROM l),
g AS (
  SELECT *, list_transform(raw, lambda x, i:
      CASE WHEN len(raw) = 1 THEN substr(x, 2, greatest(length(x) - 2, 0))
           WHEN i = 1 THEN substr(x, 2)
           WHEN i = len(raw) THEN substr(x, 1, greatest(length(x) - 1, 0))
           ELSE x END) AS fields
  FROM f)
"""

INSERT_VALUES_RAW_SQL = _RAW.format(src="(SELECT * FROM sql_dump WHERE strpos(line, 'VALUES') > 0)") + """
SELECT dump_file, line_no, unnest(range(len(fields)))::INT AS pos, unnest(fields) AS field
FROM g WHERE len(raw) > 0 AND raw[1] <> ''
"""

SEQUENTIAL_KEYS_SQL = """
SELECT dump_file, line_no, (row_number() OVER (ORDER BY dump_file, line_no) - 1)::BIGINT AS seq,
       CAST(row_number() OVER (ORDER BY dump_file, line_no) - 1 AS VARCHAR) AS row_key
FROM sql_dump WHERE strpos(line, 'INSERT INTO IPTABLE') > 0
"""

DUMP_TO_WIDE_SQL = _RAW.format(src="""(
  SELECT *, row_number() OVER (ORDER BY dump_file, line_no) - 1 AS i
  FROM sql_dump WHERE strpos(line, 'INSERT INTO IPTABLE') > 0)""") + """
SELECT CAST(i AS VARCHAR) AS row_key, unnest(['project_id', 'varName', 'coefs', 'pvalues', 'tvalues', 'create_time']) AS qualifier,
       unnest([fields[1] || CAST(i AS VARCHAR), raw[2], raw[3], raw[4], raw[5], fields[len(fields)]]) AS value
FROM g WHERE len(raw) >= 5
"""

QUERY_LOG_LATEST_SQL = _RAW.format(
    src="(SELECT * FROM general_log WHERE strpos(line, 'INSERT INTO his_agent_status') > 0)"
) + """
SELECT '66804_00000' AS row_key, fields[1] AS project_id, raw[2] AS varName, raw[3] AS coefs,
       raw[4] AS pvalues, raw[5] AS tvalues, fields[len(fields)] AS create_time
FROM g WHERE len(raw) >= 5
ORDER BY source_file DESC, byte_offset DESC LIMIT 1
"""

_ENTRIES = r"""
WITH d AS (SELECT DISTINCT ON (source_file, byte_offset) source_file, byte_offset, line FROM general_log),
e AS (
  SELECT *, regexp_matches(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\t *\d+ [^\t\n]*\t')
              AND try_strptime(substr(line, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL AS is_entry
  FROM d),
a AS (
  SELECT *, max(CASE WHEN is_entry THEN byte_offset END)
              OVER (PARTITION BY source_file ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS anchor
  FROM e),
c AS (
  SELECT source_file, anchor AS byte_offset, string_agg(line, chr(10) ORDER BY byte_offset) AS more
  FROM a WHERE NOT is_entry AND starts_with(line, ' ') AND anchor IS NOT NULL GROUP BY ALL),
entries AS (
  SELECT a.source_file, a.byte_offset,
         strptime(substr(a.line, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') AS event_time,
         CAST(regexp_extract(a.line, '^\S+\t *(\d+) ', 1) AS BIGINT) AS thread_id,
         regexp_extract(a.line, '^\S+\t *\d+ ([^\t\n]*)\t', 1) AS command,
         CASE WHEN c.more IS NULL THEN regexp_extract(a.line, '(?s)^\S+\t *\d+ [^\t\n]*\t(.*)$', 1)
              ELSE regexp_extract(a.line, '(?s)^\S+\t *\d+ [^\t\n]*\t(.*)$', 1) || chr(10) || c.more END AS argument
  FROM a LEFT JOIN c USING (source_file, byte_offset)
  WHERE a.is_entry)
"""

GENERAL_LOG_PARSE_SQL = _ENTRIES + "SELECT * FROM entries"

QUERY_LOG_STATEMENT_COUNTS_SQL = _ENTRIES + r"""
SELECT command,
       CASE WHEN command = 'Query' THEN upper(regexp_extract(argument, '^\s*(\S*)', 1)) END AS statement,
       count(*)::BIGINT AS entries
FROM entries GROUP BY ALL
"""

QUERY_LOG_SESSIONS_SQL = _ENTRIES + r"""
, o AS (
  SELECT *, sum(CASE WHEN command = 'Connect' THEN 1 ELSE 0 END) OVER w AS session,
         sum(CASE WHEN command = 'Quit' THEN 1 ELSE 0 END) OVER w AS quits
  FROM entries
  WINDOW w AS (PARTITION BY thread_id ORDER BY event_time, source_file, byte_offset ROWS UNBOUNDED PRECEDING)),
s AS (
  SELECT *, min(quits) OVER (PARTITION BY thread_id, session) AS first_quits,
         upper(regexp_extract(argument, '^[ \t\r\n]*([^ \t\r\n]*)', 1)) AS statement
  FROM o WHERE session > 0),
i AS (  -- up to the first Quit after the Connect
  SELECT * FROM s WHERE quits = first_quits OR (command = 'Quit' AND quits = first_quits + 1)),
q AS (
  SELECT thread_id, session, map(list(statement), list(n)) AS statements, sum(n)::BIGINT AS queries
  FROM (SELECT thread_id, session, statement, count(*)::BIGINT AS n FROM i WHERE command = 'Query' GROUP BY ALL)
  GROUP BY ALL)
SELECT c.source_file, c.byte_offset, c.thread_id, c.argument AS connection, c.event_time AS connect_time,
       e.event_time AS quit_time, (epoch_us(e.event_time) - epoch_us(c.event_time)) / 1000000.0::DOUBLE AS duration_seconds,
       coalesce(q.queries, 0)::BIGINT AS queries, coalesce(q.statements, MAP {}::MAP(VARCHAR, BIGINT)) AS statements
FROM (SELECT * FROM i WHERE command = 'Connect') c
LEFT JOIN (SELECT * FROM i WHERE command = 'Quit') e USING (thread_id, session)
LEFT JOIN q USING (thread_id, session)
"""

WIDE_FILTER_COPY_SQL = """
WITH l AS (SELECT row_key, qualifier, arg_max(value, version) AS value
           FROM cells WHERE table_name = 'table1' GROUP BY ALL),
r AS (SELECT row_key, '{' || string_agg(qualifier || '=' || value, ', ' ORDER BY qualifier) || '}' AS rendered
      FROM l GROUP BY row_key),
k AS (SELECT *, row_number() OVER (ORDER BY row_key) AS i FROM r WHERE strpos(rendered, ',') > 0)
SELECT '1' || CAST(i AS VARCHAR) AS row_key, 'value' AS qualifier, rendered AS value FROM k
"""


def agent_status_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly load profile of every agent from the logged status reports."""
    return ingest.hourly_agent_status(agent_status(spark, source_dir)[0])
