"""Jobs over the service log (``server_log``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs, managed, text
from quarry.sources.tables import read_table, spread
from quarry.sources.textfiles import numbered_lines
from quarry.workspace import new_workspace


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The service log as stored; filters and counts on it reach the scan directly."""
    return read_table(spark, source_dir, "server_log")


def _log_for_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The service log spread over all cores for CPU-heavy tokenizing and parsing."""
    return spread(read_table(spark, source_dir, "server_log"))


@dataclass
class WordFrequency:
    """Ranked word counts of a log with its line and vocabulary totals."""

    ranked: DataFrame
    summary: DataFrame


def word_frequency_report(spark: SparkSession, source_dir: str) -> WordFrequency:
    """Ranked word counts plus one summary row: lines, tokens, distinct words."""
    log = _log_for_parsing(spark, source_dir)
    counts = text.word_counts(log.select("line"))
    ranked = text.with_rank(counts).select("word", "n", "rank").orderBy(F.desc("n"), "word")
    none = F.lit(None).cast("bigint")
    vocab = counts.agg(
        none.alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    lines = log.agg(F.count(F.lit(1)).alias("lines"), none.alias("tokens"), none.alias("distinct_words"))
    # Two one-row results folded into one row.
    summary = lines.unionByName(vocab).agg(*[F.max(c).alias(c) for c in ("lines", "tokens", "distinct_words")])
    return WordFrequency(ranked, summary)


def word_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked token counts over every log line: ``word, n, rank``."""
    return word_frequency_report(spark, source_dir).ranked


def index_log_words(spark: SparkSession, source_dir: str) -> str:
    """Store the word index of the service log; returns the name of its table."""
    ws = new_workspace(spark, "wordindex")
    postings = text.word_postings(_log_for_parsing(spark, source_dir).select("host", "path", "line_id", "line"))
    managed.save_table(postings, ws.database, "postings")
    return ws.table("postings")


def log_word_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index every word of the service log and list its lines in each file.

    Single words are looked up in the stored index with :func:`quarry.operators.text.lines_with_word`.
    """
    return text.word_files(spark.table(index_log_words(spark, source_dir)))


def tokenize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.tokenize(_log_for_parsing(spark, source_dir).select("line_id", "line"))


def log_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.line_stats(_log(spark, source_dir).select("host", "path"))


def log_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.triage_counts(_log(spark, source_dir).select("line"))


def log_triage_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines behind ``mysql_error_lines``: ``line_id, line``."""
    return text.triage_lines(_log(spark, source_dir).select("line_id", "line"))


def filter_contains(spark: SparkSession, source_dir: str, needle: str = "INFO") -> DataFrame:
    return text.filter_contains(_log(spark, source_dir).select("line_id", "line"), needle)


def filter_like_all(
    spark: SparkSession, source_dir: str, patterns: list[str] | None = None
) -> DataFrame:
    patterns = ["%ERROR%", "%MySQL%"] if patterns is None else patterns
    return text.filter_like_all(_log(spark, source_dir).select("line_id", "line"), patterns)


def distinct_word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.distinct_words(_log_for_parsing(spark, source_dir).select("line"))


def top_k_words(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    counts = text.word_counts(_log_for_parsing(spark, source_dir).select("line"))
    return text.top_k(counts, k).select("word", "n", "rank")


def approx_distinct_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.approx_distinct_words(_log_for_parsing(spark, source_dir).select("line"))


def approx_top_words(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return text.approx_top_words(_log_for_parsing(spark, source_dir).select("line"), k)


def log_parse_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.parse_headers(_log_for_parsing(spark, source_dir)).select(*logs.HEADER_COLUMNS)


def log_header_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.header_rejects(_log_for_parsing(spark, source_dir).select("line_id", "line"))


def late_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.late_lines(logs.parse_headers(_log_for_parsing(spark, source_dir)))


def log_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.level_counts(logs.parse_headers(_log_for_parsing(spark, source_dir)))


def log_template_mining(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.log_templates(logs.parse_headers(_log_for_parsing(spark, source_dir)))


def log_exception_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which exceptions end the events of each component, how often and where."""
    return logs.exception_report(_log_for_parsing(spark, source_dir))


def log_error_bursts(spark: SparkSession, source_dir: str, multiple: float = 2.0) -> DataFrame:
    """Ten-minute windows with far more errors than the host's median window."""
    return logs.error_bursts(logs.parse_headers(_log_for_parsing(spark, source_dir)), multiple)


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of log files kept as ``host=<host>/path=<path>/<file>``."""
    return numbered_lines(spark, folder, ["host", "path"]).select("host", "path", "line_no", "line")


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.
# Tokens follow String.split(" "): trailing empty pieces dropped, a blank line is one
# empty token and a line of spaces has none.
_TOKENS = """
WITH t AS (
  SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM server_log),
w AS (SELECT unnest(toks) AS word FROM t),
c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word),
r AS (SELECT word, n, (rank() OVER (ORDER BY n DESC))::BIGINT AS rank FROM c)
"""

WORD_FREQUENCY_SQL = _TOKENS + "SELECT word, n, rank FROM r"

TOP_K_WORDS_SQL = _TOKENS + "SELECT word, n, rank FROM r WHERE rank <= 20"

DISTINCT_WORD_COUNT_SQL = _TOKENS + "SELECT count(DISTINCT word)::BIGINT AS words FROM w"

TOKENIZE_LINES_SQL = _TOKENS + (
    "SELECT line_id, unnest(range(len(toks)))::INT AS pos, unnest(toks) AS token FROM t"
)

LOG_LINE_COUNT_SQL = """
SELECT count(*)::BIGINT AS lines, count(DISTINCT host)::BIGINT AS hosts,
       (SELECT count(*) FROM (SELECT DISTINCT host, path FROM server_log))::BIGINT AS files
FROM server_log
"""

LOG_TRIAGE_SQL = """
SELECT count(*) FILTER (WHERE strpos(line, 'ERROR') > 0)::BIGINT AS error_lines,
       count(*) FILTER (WHERE strpos(line, 'ERROR') > 0 AND strpos(line, 'MySQL') > 0)::BIGINT
         AS mysql_error_lines
FROM server_log
"""

FILTER_CONTAINS_SQL = "SELECT line_id, line FROM server_log WHERE strpos(line, 'INFO') > 0"

FILTER_LIKE_ALL_SQL = (
    "SELECT line_id, line FROM server_log WHERE line LIKE '%ERROR%' AND line LIKE '%MySQL%'"
)

_HEADERS = r"""
WITH s AS (SELECT line_id, host, received_at, regexp_replace(line, '\r$', '') AS l FROM server_log),
p AS (
  SELECT line_id, host, received_at,
         try_strptime(regexp_extract(l, '^(\S+ \S+) ', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         regexp_extract(l, '^\S+ \S+ ([A-Z]+) ', 1) AS level,
         regexp_extract(l, '^\S+ \S+ [A-Z]+ +\[([^\]\t\n]*)\] ', 1) AS thread,
         regexp_extract(l, '^\S+ \S+ [A-Z]+ +\[[^\]\t\n]*\] ([^\t\n]*?): ', 1) AS component,
         regexp_extract(l, '(?s)^\S+ \S+ [A-Z]+ +\[[^\]\t\n]*\] [^\t\n]*?: (.*)$', 1) AS message
  FROM s
  WHERE regexp_matches(l, '(?s)^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} [A-Z]+ +\[[^\]\t\n]*\] [^\t\n]*?: .*$')),
h AS (SELECT * FROM p WHERE log_time IS NOT NULL)
"""

LOG_PARSE_HEADER_SQL = _HEADERS + (
    "SELECT line_id, host, log_time, level, thread, component, message FROM h"
)

LATE_LOG_LINES_SQL = _HEADERS + """
SELECT host, log_time::DATE AS day, count(*)::BIGINT AS headers,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(log_time) > 3600000000)::BIGINT AS late,
       floor(max(epoch_us(received_at) - epoch_us(log_time)) / 1000000.0)::BIGINT AS max_delay_seconds
FROM h GROUP BY 1, 2
"""

LOG_LEVEL_COUNTS_SQL = _HEADERS + """
SELECT host, level, date_trunc('hour', log_time) AS hour, count(*)::BIGINT AS lines
FROM h GROUP BY 1, 2, 3
"""

LOG_LEVEL_WINDOWS_SQL = _HEADERS + """
SELECT host, level, time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, log_time) + INTERVAL 10 MINUTE AS window_end,
       count(*)::BIGINT AS lines
FROM h GROUP BY ALL
"""

LOG_EXCEPTION_REPORT_SQL = _HEADERS + r"""
, l AS (
  SELECT s.host, s.path, s.line_no, s.line_id, h.log_time, h.component, h.line_id IS NOT NULL AS is_header,
         CASE WHEN h.line_id IS NOT NULL THEN h.message
              WHEN NOT regexp_matches(s.line, '^[ \t]+at ') THEN s.line END AS text
  FROM server_log s LEFT JOIN h USING (line_id)),
n AS (
  SELECT *, list_filter(regexp_extract_all(text, '[A-Za-z0-9_$.]+'),
                        lambda x: contains(x, '.') AND (ends_with(x, 'Exception') OR ends_with(x, 'Error')))[-1] AS exception,
         count(*) FILTER (WHERE is_header) OVER (PARTITION BY host, path ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS event
  FROM l),
e AS (
  SELECT host, path, event, max(component) AS component, max(log_time) AS log_time,
         arg_max(exception, (line_no, line_id)) AS exception
  FROM n WHERE event > 0 GROUP BY ALL)
SELECT component, exception, count(*)::BIGINT AS events, count(DISTINCT host)::BIGINT AS hosts,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM e WHERE exception IS NOT NULL GROUP BY ALL
"""

LOG_ERROR_BURSTS_SQL = _HEADERS + """
, c AS (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start, count(*)::BIGINT AS errors
  FROM h WHERE level = 'ERROR' GROUP BY ALL),
m AS (SELECT host, median(errors)::DOUBLE AS median_errors FROM c GROUP BY host)
SELECT host, window_start, errors, median_errors FROM c JOIN m USING (host) WHERE errors > 2 * median_errors
"""

LOG_WORD_INDEX_SQL = """
WITH w AS (SELECT host, path, line_id, unnest(string_split(line, ' ')) AS word FROM server_log)
SELECT word, host, path, list_sort(list(DISTINCT line_id)) AS line_ids, count(*)::BIGINT AS occurrences
FROM w WHERE word <> '' GROUP BY ALL
"""
