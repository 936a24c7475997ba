import re

import pyarrow.parquet as pq
import pytest

from quarry.plans import ingest
from tests import ref_parsers as ref
from tests.compare import _sorted


def _rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_insert_values_raw(spark, request, folder):
    source = request.getfixturevalue(folder)
    want = []
    for r in _rows(source, "sql_dump"):
        if "VALUES" not in r["line"]:
            continue
        f = ref.raw_fields(r["line"])
        if not f or f[0] == "":
            continue
        for i, x in enumerate(ref.trim_ends(f)):
            want.append((r["dump_file"], r["line_no"], i, x))
    assert _sorted(ingest.insert_values_raw(spark, source).collect()) == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_insert_values_typed(spark, request, folder):
    source = request.getfixturevalue(folder)
    want, aside = [], set()
    for r in _rows(source, "sql_dump"):
        if not re.match(r"\s*insert\s+into\s", r["line"], re.I):
            continue
        p = ref.parse_insert(r["line"])
        if p is None or p[2] is None:
            aside.add((r["dump_file"], r["line_no"]))
            continue
        for t, tp in enumerate(p[2]):
            for i, (v, q) in enumerate(tp):
                want.append((r["dump_file"], r["line_no"], p[0], t, i, v, q))
    assert _sorted(ingest.insert_values_typed(spark, source).collect()) == _sorted(want)
    got_aside = {(r.dump_file, r.line_no) for r in ingest.insert_values_set_aside(spark, source).collect()}
    assert got_aside == aside


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sequential_keys_and_dump_to_wide(spark, request, folder):
    source = request.getfixturevalue(folder)
    lines = sorted((r for r in _rows(source, "sql_dump") if "INSERT INTO IPTABLE" in r["line"]),
                   key=lambda r: (r["dump_file"].encode(), r["line_no"]))
    got = _sorted(ingest.sequential_keys(spark, source, start=5, prefix="k").collect())
    assert got == _sorted((r["dump_file"], r["line_no"], 5 + i, f"k{5 + i}") for i, r in enumerate(lines))
    want = []
    for i, r in enumerate(lines):
        f = ref.raw_fields(r["line"])
        if f is None or len(f) < 5:
            continue
        f = ref.trim_ends(f)
        vals = [f[0] + str(i), f[1], f[2], f[3], f[4], f[-1]]
        names = ["project_id", "varName", "coefs", "pvalues", "tvalues", "create_time"]
        want += [(str(i), q, v) for q, v in zip(names, vals)]
    assert _sorted(ingest.dump_to_wide(spark, source).collect()) == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_general_log_parse_and_agent_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    entries = ref.log_entries(_rows(source, "general_log"))
    assert _sorted(ingest.general_log_parse(spark, source).collect()) == _sorted(entries)
    rows = ref.agent_rows(entries)
    assert _sorted(ingest.agent_status_ingest(spark, source).collect()) == _sorted(rows)
    counts = {}
    for e in entries:
        st = re.match(r"\s*(\S*)", e[5]).group(1).upper() if e[4] == "Query" else None
        counts[(e[4], st)] = counts.get((e[4], st), 0) + 1
    got = ingest.query_log_statement_counts(spark, source).collect()
    assert _sorted(got) == _sorted((k[0], k[1], v) for k, v in counts.items())


def test_agent_status_ingest_is_idempotent(spark, sf001):
    from quarry.workspace import new_workspace

    ws = new_workspace(spark, "idem")
    rows, _ = ingest.agent_status(spark, sf001)
    ingest.ingest_agent_status(spark, rows, ws.database)
    first = spark.table(ws.table("agent_status")).count()
    ingest.ingest_agent_status(spark, rows, ws.database)
    assert spark.table(ws.table("agent_status")).count() == first == rows.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_and_quantiles(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = ref.agent_rows(ref.log_entries(_rows(source, "general_log")))
    best = {}
    for r in rows:
        if r[4] is None or r[11] is None:
            continue
        key = (r[11], r[3], r[0].encode(), r[1], r[2])
        if r[4] not in best or key > best[r[4]][0]:
            best[r[4]] = (key, r)
    want = [(a, r[11], r[3], r[5], r[6], r[7], r[8], r[9], r[10]) for a, (_, r) in best.items()]
    assert _sorted(ingest.agent_status_latest(spark, source).collect()) == _sorted(want)
    by_agent = {}
    for r in rows:
        if r[4] is not None and r[5] is not None:
            by_agent.setdefault(r[4], []).append(r[5])
    import math
    for q in ingest.approx_agent_cpu_quantiles(spark, source).collect():
        vals = sorted(by_agent[q.agentname])
        assert q.n == len(vals)
        for p, got in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            target = math.ceil(p * len(vals))
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_log_latest(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    lines = [r for r in _rows(sf001, "general_log") if "INSERT INTO his_agent_status" in r["line"]]
    last = None
    for r in sorted(lines, key=lambda r: (r["source_file"].encode(), r["byte_offset"])):
        f = ref.raw_fields(r["line"])
        if f is not None and len(f) >= 5:
            f = ref.trim_ends(f)
            last = ("66804_00000", f[0], f[1], f[2], f[3], f[4], f[-1])
    got = [tuple(r) for r in ingest.query_log_latest(spark, sf001).collect()]
    assert got == ([last] if last else [])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wide_filter_copy(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    cells = [r for r in _rows(sf001, "cells") if r["table_name"] == "table1"]
    latest = {}
    for c in cells:
        k = (c["row_key"], c["qualifier"])
        if k not in latest or c["version"] > latest[k][0]:
            latest[k] = (c["version"], c["value"])
    rows = {}
    for (rk, q), (_, v) in latest.items():
        rows.setdefault(rk, []).append((q, v))
    kept = []
    for rk in sorted(rows, key=lambda s: s.encode()):
        text = "{" + ", ".join(f"{q}={v}" for q, v in sorted(rows[rk], key=lambda e: e[0].encode())) + "}"
        if "," in text:
            kept.append(text)
    want = [(f"1{i + 1}", "value", t) for i, t in enumerate(kept)]
    assert _sorted(ingest.wide_filter_copy(spark, sf001).collect()) == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_agent_status_hourly(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = ref.agent_rows(ref.log_entries(_rows(source, "general_log")))
    groups = {}
    for r in rows:
        if r[4] is None or r[11] is None:
            continue
        groups.setdefault((r[4], r[11].replace(minute=0, second=0)), []).append(r)

    def avg(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    def top(xs):
        xs = [x for x in xs if x is not None]
        return max(xs) if xs else None

    def total(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) if xs else None

    want = []
    for (agent, hour), rs in groups.items():
        stats = []
        for i in (5, 6, 7):
            stats += [avg([r[i] for r in rs]), top([r[i] for r in rs])]
        want.append((agent, hour, len(rs), *stats, total([r[9] for r in rs]), total([r[10] for r in rs])))
    assert _sorted(ingest.agent_status_hourly(spark, source).collect()) == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_log_row_is_an_entry_a_continuation_or_dropped(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = {(r["source_file"], r["byte_offset"]): r["line"] for r in _rows(source, "general_log")}
    entries = {(r.source_file, r.byte_offset) for r in ingest.general_log_parse(spark, source).collect()}
    dropped = {(r.source_file, r.byte_offset): r.reason for r in ingest.general_log_dropped(spark, source).collect()}
    assert entries.isdisjoint(dropped)
    joined = set(rows) - entries - set(dropped)
    assert all(rows[k].startswith(" ") for k in joined)
    assert all(rows[k].startswith(" ") for k, why in dropped.items() if why == "continuation_without_entry")
