"""Streaming jobs over landing folders of Parquet files.

Run functions start a query with ``trigger(availableNow=True)``, process what has
landed, and return when it is done; calling them again resumes from the checkpoint.
Result functions read what the sinks hold.

Aggregations in update mode write each micro-batch's changed rows to
``<out>/updates/batch_id=<n>`` (overwritten if the batch is replayed); the result is
the newest version of every key, taken with one aggregation over the update files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import head_fields, header_head
from quarry.operators import changelog, ingest, text
from quarry.plans.ingest import ingest_agent_status, ingest_set_aside
from quarry.sources.widestore import WideStore

SERVER_LOG_SCHEMA = (
    "line_id bigint, host string, path string, line_no bigint, received_at timestamp_ntz, line string"
)
GENERAL_LOG_SCHEMA = "source_file string, byte_offset bigint, received_at timestamp_ntz, line string"
MUTATIONS_SCHEMA = (
    "mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, "
    "row_key string, family string, columns array<string>, cell_values array<string>"
)
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing under ``folder`` (oldest first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _keep_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return write


@contextmanager
def _store_per_core(spark: SparkSession, on_disk: bool = False) -> Iterator[None]:
    """Streams started inside keep their state in one store per core at most.

    There is a store for each shuffle partition, and every micro-batch writes files for each of
    them, however few rows it has. With ``on_disk``, stores hold their keys in RocksDB instead of the
    executors' memory. A checkpoint keeps the number and the kind of stores that its first run had.
    """
    key = "spark.sql.shuffle.partitions"
    settings = {key: str(min(int(spark.conf.get(key)), max(spark.sparkContext.defaultParallelism, 1)))}
    if on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STORE
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _run(stream: DataFrame, mode: str, checkpoint: str, sink) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_updates(spark: SparkSession, out_dir: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Newest value of every key over all update batches."""
    try:
        updates = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_dir}/updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if not keys:
        top = updates.orderBy(F.desc("batch_id")).limit(1)
        return top.select(*values)
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v")
    )
    return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ------------------------------------------------------------------ word counts


def run_word_frequency(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    counts = text.words(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    with _store_per_core(lines.sparkSession, on_disk=True):  # the words of a log grow with it
        _run(counts, "update", checkpoint, _keep_updates(out_dir))


def word_frequency_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = latest_updates(spark, out_dir, ["word"], ["n"], "word string, n bigint")
    return text.with_rank(counts).select("word", "n", "rank")


# ------------------------------------------------------------------ triage counts


def run_log_triage(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    with _store_per_core(lines.sparkSession):
        _run(text.triage_counts(lines.select("line")), "update", checkpoint, _keep_updates(out_dir))


def log_triage_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(
        spark, out_dir, [], ["error_lines", "mysql_error_lines"],
        "error_lines bigint, mysql_error_lines bigint",
    )


# ------------------------------------------------------------------ windows of log time

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(written: Column) -> Column:
    """The written (zone-less) time as an instant read in UTC, for watermarks and windows."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), written))


def written_time(instant: Column) -> Column:
    """Back from such an instant to the zone-less written time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _headers(lines: DataFrame) -> DataFrame:
    # As the argument of a function, the head is matched once for all fields that are read from it.
    def fields(head: Column) -> Column:
        return F.struct(*[c.alias(k) for k, c in head_fields(head).items() if k in ("is_header", "log_time", "level")])

    parsed = lines.select("host", F.transform(F.array(header_head(F.col("line"))), fields)[0].alias("h")).where("h.is_header")
    return parsed.select("host", "h.*").withColumn("event_time", event_time(F.col("log_time")))


def run_log_level_windows(
    lines: DataFrame, out_dir: str, checkpoint: str, window: str = "10 minutes", late: str = "48 hours"
) -> None:
    """Header lines per host, level and window of log time; state older than ``late`` behind
    the newest log time seen is dropped."""
    counts = (
        _headers(lines)
        .withWatermark("event_time", late)
        .groupBy("host", "level", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "host", "level",
            written_time(F.col("w.start")).alias("window_start"),
            written_time(F.col("w.end")).alias("window_end"),
            "lines",
        )
    )
    with _store_per_core(lines.sparkSession):
        _run(counts, "update", checkpoint, _keep_updates(out_dir))


def log_level_windows_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(
        spark, out_dir, ["host", "level", "window_start"], ["window_end", "lines"],
        "host string, level string, window_start timestamp_ntz, window_end timestamp_ntz, lines bigint",
    ).select("host", "level", "window_start", "window_end", "lines")


def run_error_alerts(
    lines: DataFrame, out_dir: str, checkpoint: str, window: str = "5 minutes", late: str = "10 minutes"
) -> None:
    """ERROR header lines per host and window, emitted once a window closes.

    Lines arriving after the watermark (``late`` behind the newest log time seen) are
    dropped. Append mode into a Parquet file sink, which records its own commits.
    """
    counts = (
        _headers(lines)
        .where(F.col("level") == "ERROR")
        .withWatermark("event_time", late)
        .groupBy("host", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .select(
            "host",
            written_time(F.col("w.start")).alias("window_start"),
            written_time(F.col("w.end")).alias("window_end"),
            "errors",
        )
    )
    with _store_per_core(lines.sparkSession):
        query = (
            counts.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{out_dir}/alerts")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def error_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "host string, window_start timestamp_ntz, window_end timestamp_ntz, errors bigint"
    ).parquet(f"{out_dir}/alerts")


# ------------------------------------------------------------------ agent status ingest


def run_agent_status_ingest(lines: DataFrame, database: str, checkpoint: str, table: str = "agent_status") -> None:
    """Parse each micro-batch of shipped query-log files and append new rows once.

    A batch holds whole files, so continued statements join within it; rows already
    stored (same source_file, byte_offset, tuple_no) are not written again, which also
    makes a replayed batch harmless. Statements that cannot be read are kept the same way, with
    the reason, in ``<table>_set_aside``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        entries, _ = ingest.log_entries(batch)
        tuples = ingest.agent_tuples(entries, ingest.AGENT_STATUS_TABLE).persist()  # both tables need them
        rows, aside = ingest.typed_agent_status(tuples)
        ingest_agent_status(batch.sparkSession, rows, database, table)
        ingest_set_aside(batch.sparkSession, aside, database, f"{table}_set_aside")
        tuples.unpersist()

    _run(lines, "append", checkpoint, write)


def stored_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A managed table as it is now, after writes made by a streaming query."""
    from quarry.operators.managed import qualified

    name = qualified(database, table)
    spark.catalog.refreshTable(name)
    return spark.table(name)


# ------------------------------------------------------------------ change log


def run_wide_mutations(changes: DataFrame, store: WideStore, checkpoint: str) -> None:
    """Log each arriving delivery batch into the store, then fold the log into the cells.

    Each micro-batch is validated and written to a log step of its own (a replay rewrites
    it), so a delivery batch may arrive in several files. The step and the last applied
    batch are committed with the store's manifest.
    """

    stream = f"stream-{zlib.crc32(checkpoint.encode()):08x}"  # step names of other streams differ

    def write(batch: DataFrame, batch_id: int) -> None:
        batches = [r[0] for r in batch.select("batch").distinct().orderBy("batch").collect()]
        if batches:
            changelog.log_batches(store, batch, batches, step=f"{stream}-{batch_id}")

    _run(changes, "append", checkpoint, write)
    changelog.compact(store)
