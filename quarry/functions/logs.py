"""Parsing of service-log header lines and database query-log entry lines.

Lines may be tens of kilobytes long, so each parser matches only the short head of a
line with one regular expression, reads the fields from that head, and takes the rest
of the line (message or argument) by position instead of scanning it again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Head of a service-log header line: 'YYYY-MM-DD HH:MM:SS,mmm LEVEL [thread] component: '.
# The level is padded with spaces; the component ends at the first ': ' after the bracket.
HEADER_HEAD = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} [A-Z]+ +\[[^\]\t\n]*\] [^\t\n]*?: "

# Head of a query-log entry line: ISO time with microseconds and Z, tab, right-aligned
# thread id, space, command up to the next tab, tab. The argument is the rest.
ENTRY_HEAD = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\t *\d+ [^\t\n]*\t"


def _int(text: Column, start: int, length: int) -> Column:
    return text.substr(start, length).try_cast("int")


def _ntz(text: Column, frac_digits: int) -> Column:
    """TIMESTAMP_NTZ from 'YYYY-MM-DD?HH:MM:SS?f...' at the start of ``text``; NULL if impossible."""
    seconds = F.concat(text.substr(18, 2), F.lit("."), text.substr(21, frac_digits))
    return F.try_make_timestamp_ntz(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
        _int(text, 12, 2), _int(text, 15, 2), seconds.try_cast(f"decimal(16,{frac_digits})"),
    )


def strip_cr(line: Column) -> Column:
    """The line without one trailing ``\\r``."""
    return F.regexp_replace(line, "\r\\z", "")


def header_head(line: Column) -> Column:
    """The head of a header line, up to its message; empty for any other line."""
    return F.regexp_extract(strip_cr(line), HEADER_HEAD, 0)


def head_fields(head: Column) -> dict[str, Column]:
    """What the head of a line says; ``is_header`` is false for an empty head or an impossible time."""
    log_time = _ntz(head, 3)
    return {
        "is_header": (head != "") & log_time.isNotNull(),
        "log_time": log_time,
        "level": F.regexp_extract(head, r"^\S+ \S+ ([A-Z]+)", 1),
        "thread": F.regexp_extract(head, r"\[([^\]\t\n]*)\] ", 1),
        "component": F.regexp_extract(head, r"^[^\[]*\[[^\]\t\n]*\] (.*): \z", 1),
    }


def header_fields(line: Column) -> dict[str, Column]:
    """Columns of a header line; ``is_header`` is false for any other line."""
    text, head = strip_cr(line), header_head(line)
    return head_fields(head) | {"message": text.substr(F.length(head) + 1, F.length(text))}


def non_header_reason(line: Column) -> Column:
    """Why a line is not a header line (NULL for header lines)."""
    text = strip_cr(line)
    f = header_fields(line)
    return (
        F.when(f["is_header"], F.lit(None).cast("string"))
        .when(text == "", "blank")
        .when(F.trim(text, F.lit(" \t")) == "", "whitespace_only")
        .when(text.rlike(r"^[ \t]"), "continuation")
        .when(text.rlike(HEADER_HEAD), "bad_timestamp")
        .otherwise("not_a_header")
    )


def entry_fields(line: Column) -> dict[str, Column]:
    """Columns of a query-log entry line; ``is_entry`` is false for any other line."""
    head = F.regexp_extract(line, ENTRY_HEAD, 0)
    event_time = _ntz(head, 6)
    return {
        "is_entry": (head != "") & event_time.isNotNull(),
        "event_time": event_time,
        "thread_id": F.regexp_extract(head, r"^\S+\t *(\d+) ", 1).try_cast("bigint"),
        "command": F.regexp_extract(head, r"^\S+\t *\d+ ([^\t\n]*)\t\z", 1),
        "argument": line.substr(F.length(head) + 1, F.length(line)),
    }
