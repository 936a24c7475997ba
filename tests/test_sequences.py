"""Jobs that look back in long sequences: events, sessions, outages and line numbers."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import ingest, logs, querylog
from quarry.operators import sequences
from quarry.plans import ingest as ingest_jobs
from quarry.plans import logs as log_jobs
from quarry.sources.textfiles import numbered_lines

CASES = [
    (log_jobs.log_exception_report, log_jobs.LOG_EXCEPTION_REPORT_SQL),
    (log_jobs.log_error_bursts, log_jobs.LOG_ERROR_BURSTS_SQL),
    (ingest_jobs.query_log_sessions, ingest_jobs.QUERY_LOG_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, check_sql, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("block", [1, 7, 1000])
@pytest.mark.parametrize("ahead", [False, True])
def test_nearest_value_does_not_depend_on_blocks(spark, block, ahead):
    rows = spark.range(200).select((F.col("id") % 3).alias("k"), "id", F.when(F.col("id") % 11 == 0, F.col("id")).alias("v"))
    got = sequences.running_extreme(rows, ["k"], ["id"], F.floor(F.col("id") / block), F.col("v"), "near", ahead=ahead)
    for r in got.collect():
        others = [i for i in range(0, 200, 11) if i % 3 == r.k and (i > r.id if ahead else i < r.id)]
        assert r.near == ((min if ahead else max)(others) if others else None)


def test_exceptions_of_made_up_events(spark, monkeypatch):
    monkeypatch.setattr(logs, "LINE_BLOCK", 2)
    head = "2026-05-04 10:00:0{},000 ERROR [t] {}: "
    lines = [  # made-up log lines; equal line numbers are ordered by line_id
        (1, "x.LostException before any header"), (2, head.format(1, "db") + "failed: a.FirstError"), (3, "b.SecondException: why"),
        (3, "Caused by: c.d.ThirdError. and c.$E_1Exception"), (4, "\tat e.FrameException.run"), (5, ""),
        (6, head.format(2, "db") + "plain Exception, no name"), (7, "   not a frame f.OddError\r"), (8, head.format(3, "web") + "x.yExceptions"),
    ]
    df = spark.createDataFrame([(i, "h", "p", n, x) for i, (n, x) in enumerate(lines)], "line_id bigint, host string, path string, line_no bigint, line string")
    got = sorted((r.component, r.exception, r.events, r.first_seen.second) for r in logs.exception_report(df.repartition(4)).collect())
    assert got == [("db", "c.$E_1Exception", 1, 1), ("db", "f.OddError", 1, 2)]


def test_only_lines_that_matter_are_taken_apart(spark, tmp_path):
    head = "2026-05-04 10:00:0{},000 ERROR [{}] {}: "
    lines = [  # a made-up log: names outside the message, an impossible time, frames, no text and a line that comes twice
        head.format(1, "a.ThreadError", "db") + "fine", "\tat b.FrameException(x)", None, "an Error, no name",
        head.format(2, "t", "db") + "c.FirstError\r", "2026-13-04 10:00:03,000 ERROR [t] web: d.LastException", "",
        head.format(4, "t", "e.NameError") + "Exception", head.format(5, "t", "web") + "f.G.OddError: h",
    ]
    rows = [("h", "p", i, i, x) for i, x in enumerate([*lines, lines[-1]])]
    spark.createDataFrame([*rows, rows[4]], "host string, path string, line_no bigint, line_id bigint, line string").write.parquet(str(tmp_path / "log"))
    report = logs.exception_report(spark.read.parquet(str(tmp_path / "log")))
    got = {(r.component, r.exception, r.events, r.hosts, r.first_seen.second) for r in report.collect()}
    assert got == {("db", "d.LastException", 1, 1, 2), ("web", "f.G.OddError", 2, 1, 5)}
    # Fields are read after the filter, not once more inside it.
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [x for x in plan if "Filter" in x and "regexp_extract" in x]


def test_bursts_exceed_twice_the_median_window(spark):
    counts = {"even": [1, 1, 2, 3, 4], "odd": [2, 4, 5, 9], "steady": [3, 3, 6]}
    start = dt.datetime(2026, 5, 4, 23, 50)
    rows = [(h, start + dt.timedelta(minutes=10 * w, seconds=i), "ERROR") for h, c in counts.items() for w, n in enumerate(c) for i in range(n)]
    rows += [("steady", start, "INFO")] * 50
    df = spark.createDataFrame(rows, "host string, log_time timestamp_ntz, level string")
    got = {(r.host, r.errors, r.median_errors, r.window_start) for r in logs.error_bursts(df).collect()}
    assert got == set()  # exactly twice the median is no burst
    got = {(r.host, r.errors, r.median_errors, r.window_start) for r in logs.error_bursts(df, multiple=1.9).collect()}
    assert got == {
        ("even", 4, 2.0, start + dt.timedelta(minutes=40)), ("odd", 9, 4.5, start + dt.timedelta(minutes=30)),
        ("steady", 6, 3.0, start + dt.timedelta(minutes=20)),
    }


def test_sessions_over_many_hours(spark):
    t = dt.datetime(2026, 5, 4)
    entries = [  # made-up entries of one thread
        (0, "Query", "SELECT early"), (1, "Connect", "a@h"), (2, "Query", " \n select 1"), (30, "Query", "INSERT x"), (31, "Quit", ""),
        (32, "Query", "SELECT late"), (40, "Connect", "b@h"), (41, "Connect", "c@h"), (90, "Query", ""), (91, "Init DB", "d"),
    ]
    df = spark.createDataFrame(
        [("f", i, t + dt.timedelta(hours=h), 7, c, a) for i, (h, c, a) in enumerate(entries)],
        "source_file string, byte_offset bigint, event_time timestamp_ntz, thread_id bigint, command string, argument string",
    )
    got = {r.connection: (r.duration_seconds, r.queries, r.statements) for r in querylog.sessions(df).collect()}
    assert got == {"a@h": (30 * 3600.0, 2, {"SELECT": 1, "INSERT": 1}), "b@h": (None, 0, {}), "c@h": (None, 1, {"": 1})}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outages_match_sorted_report_times(spark, request, folder):
    source = request.getfixturevalue(folder)
    entries = ingest.log_entries(spark.read.parquet(f"{source}/general_log.parquet"))[0]
    end = entries.agg(F.max("event_time")).first()[0]
    times = {}
    for r in ingest.agent_status_rows(entries)[0].where("agentname is not null").select("agentname", "event_time").collect():
        times.setdefault(r.agentname, set()).add(r.event_time)
    want = []
    for agent, seen in times.items():
        seen = sorted(seen)
        for a, b in zip(seen, [*seen[1:], None], strict=True):
            if (b or end) - a > dt.timedelta(hours=2):
                want.append((agent, a, b, int(((b or end) - a).total_seconds())))
    got = [tuple(r) for r in ingest_jobs.agent_outages(spark, source, gap_seconds=7200).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_alarms_carry_the_last_report_before_them(spark):
    t = dt.datetime(2026, 5, 4)
    rows = [  # made-up reports and alarms: is_alarm, place, hours, agent, cpu
        (False, 0, 0, "a", 1.0), (True, 1, 0, "a", None), (False, 2, 0, "a", None), (True, 3, 50, "a", None),
        (False, 4, 51, "a", 5.0), (True, 5, 50, "A", None), (False, 6, 1, None, 9.0), (True, 7, 2, None, None), (True, 7, 2, None, None),
    ]
    df = spark.createDataFrame(
        [(k, "f", i, 0, t + dt.timedelta(hours=h), a, None, None, c, c, c) for k, i, h, a, c in rows],
        "is_alarm boolean, source_file string, byte_offset bigint, tuple_no int, event_time timestamp_ntz, agentname string,"
        " level string, msg string, sys_cpu double, sys_mem double, sys_disk double",
    )
    got = sorted((r.byte_offset, r.status_time, r.sys_cpu) for r in querylog.alarm_context(df).collect())
    # The later of two reports at one time counts, although its values are NULL.
    assert got == [(1, t, None), (3, t, None), (5, None, None), (7, None, None), (7, None, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alarm_context_matches_a_scan_of_all_reports(spark, request, folder):
    source = request.getfixturevalue(folder)
    reports = {}
    for r in ingest_jobs.agent_status(spark, source)[0].collect():
        reports.setdefault(r.agentname, []).append((r.event_time, r.source_file, r.byte_offset, r.tuple_no, r.sys_cpu, r.sys_disk))
    alarms = ingest_jobs.agent_alarm_context(spark, source).collect()
    assert alarms and len({(r.source_file, r.byte_offset, r.tuple_no) for r in alarms}) == len(alarms)
    for r in alarms:
        before = [x for x in reports.get(r.agentname, []) if r.agentname is not None and x[0] <= r.alarm_time]
        last = max(before, key=lambda x: x[:4]) if before else (None,) * 6
        assert (r.status_time, r.sys_cpu, r.sys_disk) == (last[0], *last[4:])


def test_disk_forecast_of_known_lines(spark):
    t = dt.datetime(2026, 5, 4)
    rows = [("grows", h, 50 + h / 12) for h in (0, 0, 6, 24, 48)] + [("flat", 0, 40.0), ("flat", 9, 40.0), ("full", 0, 99.0), ("full", 24, 101.0)]
    rows += [("falls", 0, 9.0), ("falls", 24, 8.0), ("once", 3, 1.0), ("once", 3, 2.0), (None, 0, 1.0), (None, 1, 2.0), ("flat", 10, None)]
    for shift in (0, 1_000_000):
        df = spark.createDataFrame(
            [(a, t + dt.timedelta(hours=h + shift), v) for a, h, v in rows], "agentname string, event_time timestamp_ntz, sys_disk double"
        )
        got = {r.agentname: tuple(r)[1:] for r in querylog.disk_forecast(df).collect()}
        at = t + dt.timedelta(hours=shift)
        assert got == {
            "grows": (5, at + dt.timedelta(hours=48), 2.0, 54.0, 23.0), "flat": (2, at + dt.timedelta(hours=9), 0.0, 40.0, None),
            "full": (2, at + dt.timedelta(hours=24), 2.0, 101.0, 0.0), "falls": (2, at + dt.timedelta(hours=24), -1.0, 8.0, None),
        }


TEXT = "first\r\n\n  two words \rlone\n\r\n日本 é\n" + "long " * 300 + "\n\ttab\r\r\nno end"


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 20])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    texts = {"a": "﻿" + TEXT, "b": TEXT + "\n", "c": "", "12": "\n\n", "d": "x\r"}
    for name, text in texts.items():
        (tmp_path / f"host={name}").mkdir()
        (tmp_path / f"host={name}" / "x.log").write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {}
        for r in numbered_lines(spark, str(tmp_path), ["host"]).collect():
            got.setdefault(r.host, {})[r.line_no] = r.line
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text.removeprefix("﻿"))
        lines = lines[:-1] if lines[-1] == "" else lines
        assert got.get(name, {}) == dict(enumerate(lines, 1)), name
