"""Character-by-character reference parsers, written independently of the Spark code."""

from __future__ import annotations

import datetime as dt
import re

INSERT_HEAD = re.compile(r"\s*insert\s+into\s+(`[^`]+`|[^\s(`,;]+)\s*", re.I | re.S)


def _read_quoted(s, i):
    """s[i] == "'"; returns (unescaped text, index after closing quote) or None."""
    out = []
    i += 1
    while i < len(s):
        c = s[i]
        if c == "\\":
            if i + 1 >= len(s):
                return None
            out.append(s[i + 1])
            i += 2
        elif c == "'":
            if i + 1 < len(s) and s[i + 1] == "'":
                out.append("'")
                i += 2
            else:
                return "".join(out), i + 1
        else:
            out.append(c)
            i += 1
    return None


def _skip_ws(s, i):
    while i < len(s) and s[i].isspace():
        i += 1
    return i


def parse_tuples(s, i):
    """Tuples from s[i:]: list of lists of (value, quoted), or None when malformed."""
    tuples = []
    while True:
        i = _skip_ws(s, i)
        if i >= len(s) or s[i] != "(":
            return None
        i += 1
        fields = []
        while True:
            j = i
            while j < len(s) and s[j] == " ":
                j += 1
            if j < len(s) and s[j] == "'":
                got = _read_quoted(s, j)
                if got is None:
                    return None
                text, j = got
                while j < len(s) and s[j].isspace():
                    j += 1
                fields.append((text, True))
            else:
                k = i
                while k < len(s) and s[k] not in ",)'(":
                    k += 1
                if k < len(s) and s[k] in "'(":
                    return None
                raw = s[i:k].strip(" ")
                fields.append((None if raw.upper() == "NULL" else raw, False))
                j = k
            if j >= len(s):
                return None
            if s[j] == ",":
                i = j + 1
                continue
            if s[j] == ")":
                i = j + 1
                break
            return None
        tuples.append(fields)
        i = _skip_ws(s, i)
        if i < len(s) and s[i] == ",":
            i += 1
            continue
        if i < len(s) and s[i] == ";":
            i = _skip_ws(s, i + 1)
        return tuples if i == len(s) else None


def parse_insert(text):
    """(table, columns or None, tuples) of an INSERT statement, or None if unreadable."""
    m = INSERT_HEAD.match(text)
    if not m:
        return None
    table = m.group(1).replace("`", "")
    i = m.end()
    columns = None
    if i < len(text) and text[i] == "(":
        close = text.find(")", i)
        inner = text[i + 1: close]
        if close < 0 or "(" in inner:
            return None
        columns = [c.replace("`", "").strip().lower() for c in inner.split(",")]
        i = _skip_ws(text, close + 1)
    if text[i: i + 6].upper() != "VALUES":
        return None
    tuples = parse_tuples(text, i + 6)
    if tuples is None:
        return ("?", None, None)
    return table, columns, tuples


def java_split_commas(s):
    parts = s.split(",")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def raw_fields(line):
    if "VALUES" not in line:
        return None
    tail = line.split("VALUES")[1][1:]
    return java_split_commas(tail)


def trim_ends(f):
    f = list(f)
    if not f:
        return f
    f[0] = f[0][1:]
    f[-1] = f[-1][:-1]
    return f


ENTRY = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6})Z\t *(\d+) ([^\t\n]*)\t(.*)", re.S)


def log_entries(rows):
    """rows: dicts of general_log; returns one tuple per entry, continuations joined."""
    files = {}
    for r in rows:
        files.setdefault(r["source_file"], {})[r["byte_offset"]] = r["line"]
    out = []
    for f, lines in files.items():
        current = None
        for off in sorted(lines):
            line = lines[off]
            m = ENTRY.fullmatch(line)
            if m:
                current = [f, off, dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S.%f"),
                           int(m.group(2)), m.group(3), m.group(4)]
                out.append(current)
            elif line.startswith(" ") and current is not None:
                current[5] = current[5] + "\n" + line
    return [tuple(e) for e in out]


NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
DATETIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def to_double(v):
    return float(v) if v is not None and NUMBER.fullmatch(v) else None


def to_datetime(v):
    if v is None or not DATETIME.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


AGENT = re.compile(r"\s*insert\s+into\s+(`?)his_agent_status\1(?![\w$])", re.I | re.S)


def agent_values(entries):
    """(source_file, byte_offset, tuple_no, event_time, values by column) of every logged report."""
    for f, off, t, _thread, command, arg in entries:
        if command != "Query":
            continue
        m = re.match(r"\s*(?i:insert\s+into)\s+(`?)his_agent_status\1(?![\w$])", arg, re.S)
        if not m:
            continue
        parsed = parse_insert(arg)
        if parsed is None or parsed[2] is None or parsed[1] is None:
            continue
        _, cols, tuples = parsed
        if len(set(cols)) != len(cols) or any(len(tp) != len(cols) for tp in tuples):
            continue
        for n, tp in enumerate(tuples):
            v = dict(zip(cols, [x[0] for x in tp]))
            yield f, off, n, t, v


def agent_rows(entries):
    return [
        (f, off, n, t, v.get("agentname"), *[to_double(v.get(c)) for c in ("sys_cpu", "sys_mem", "sys_disk")],
         v.get("net_name"), to_double(v.get("net_input")), to_double(v.get("net_output")), to_datetime(v.get("ctime")))
        for f, off, n, t, v in agent_values(entries)
    ]
