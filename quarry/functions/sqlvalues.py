"""Reading the VALUES of INSERT statements found in SQL dumps and query logs.

Two readings are offered. ``raw_fields`` cuts the text after ``VALUES`` at every comma,
as simple line-oriented loaders do: quotes, quoted commas and brackets stay data.
``statement``/``tuples``/``fields`` follow SQL: tuples in brackets, fields split at
commas outside single quotes, quoted text unescaped and bare NULL read as NULL.
All of it is regular expressions evaluated by Spark, one line at a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted SQL string: '' and backslash escapes inside.
QUOTED = r"'(?:[^'\\]++|\\[\s\S]|'')*+'"
# A bracketed part of a value, such as the arguments of a function, brackets inside included.
INNER = r"\((?:" + QUOTED + r"|[^'()]++)*+\)"
NESTED = r"\((?:" + QUOTED + r"|[^'()]++|" + INNER + r")*+\)"
# One bracketed tuple; group 1 is its body.
TUPLE = r"\(((?:" + QUOTED + r"|[^'()]++|" + NESTED + r")*+)\)"
TUPLE_NC = r"\((?:" + QUOTED + r"|[^'()]++|" + NESTED + r")*+\)"
# One field of a tuple body: a quoted string with spaces around, or unquoted text.
FIELD = r"\s*+(?:" + QUOTED + r"\s*+|(?:[^,'()]++|" + NESTED + r")*+)"

# Head of INSERT INTO <table> [(<columns>)] VALUES; keywords in any case. The tuples
# follow the head and are taken by position.
_NAME = r"(?:`[^`]+`|[^\s(`,;.]+)"
STATEMENT_HEAD = (
    r"^\s*(?i:INSERT\s+INTO)\s+(" + _NAME + r"(?:\." + _NAME + r")*)\s*(?:\(([^()]*)\))?\s*(?i:VALUES)\s*"
)
TUPLE_LIST = r"^\s*" + TUPLE_NC + r"(?:\s*,\s*" + TUPLE_NC + r")*+"
# What may follow the tuples: an update clause, a semicolon and comments.
TAIL = (
    r"^\s*(?:(?i:ON\s+DUPLICATE\s+KEY\s+UPDATE)\s(?:" + QUOTED + r"|[^'();]++|" + NESTED + r")*+)?"
    r"(?:\s|;|/\*[\s\S]*?\*/|--[^\n]*+|#[^\n]*+)*+\z"
)
BODY = r"^" + FIELD + r"(?:," + FIELD + r")*+\z"
INSERT_START = r"(?s)^\s*(?i:INSERT\s+INTO)\s"


def raw_fields(line: Column) -> Column:
    """Fields of the text after the first ``VALUES`` (up to the next one or the end).

    The text loses its first character and is cut at every comma, trailing empty
    fields dropped (an empty text is one empty field). NULL without ``VALUES``.
    """
    tail = F.try_element_at(F.split(line, "VALUES", -1), F.lit(2))
    text = tail.substr(F.lit(2), F.length(tail))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(text.rlike(r"^,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(text, r",+\z", ""), ",", -1))
    )


def trim_ends(fields: Column) -> Column:
    """The first field loses its first character and the last its last one."""
    n = F.size(fields)

    def cut(x, i):
        first = i == 0
        last = i == n - 1
        start = F.when(first, 2).otherwise(1)
        length = F.length(x) - F.when(first, 1).otherwise(0) - F.when(last, 1).otherwise(0)
        return x.substr(start, F.greatest(length, F.lit(0)))

    return F.transform(fields, cut)


def statement_parts(text: Column) -> dict[str, Column]:
    """``table``, ``column_list`` (raw list or NULL), ``values`` text of an INSERT statement."""
    head = F.regexp_extract(text, STATEMENT_HEAD, 0)
    columns = F.regexp_extract(head, STATEMENT_HEAD, 2)
    return {
        "is_insert": head != "",
        "table": F.regexp_replace(F.regexp_extract(head, STATEMENT_HEAD, 1), "`", ""),
        "column_list": F.when(columns != "", columns),
        "values": text.substr(F.length(head) + 1, F.length(text)),
    }


def column_names(column_list: Column) -> Column:
    """Lower-case column names from a bracketed column list's body."""
    return F.transform(
        F.split(column_list, ",", -1), lambda c: F.lower(F.trim(F.regexp_replace(c, "`", "")))
    )


def tuple_list(values: Column) -> Column:
    """The bracketed tuples at the start of the text after VALUES; empty if there are none."""
    return F.regexp_extract(values, TUPLE_LIST, 0)


def tail_ok(values: Column, listed: Column) -> Column:
    """Whether only an update clause, a semicolon or comments follow the tuples."""
    return values.substr(F.length(listed) + 1, F.length(values)).rlike(TAIL)


def tuples(values: Column) -> Column:
    """Bodies of the bracketed tuples."""
    return F.regexp_extract_all(values, F.lit(TUPLE), 1)


def body_ok(body: Column) -> Column:
    return body.rlike(BODY)


def fields(body: Column) -> Column:
    """Raw fields of a tuple body, split at commas outside quotes (empty fields kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(",(" + FIELD + ")"), 1)


def unescape(quoted_body: Column) -> Column:
    """Undo SQL escapes: '' and \\' give a quote, \\\\ a backslash, \\x gives x."""
    return F.regexp_replace(quoted_body, r"(?s)\\(.)|'(')", "$1$2")


def field_value(raw: Column) -> dict[str, Column]:
    """``value`` (NULL for a bare NULL) and ``quoted`` of one raw field."""
    t = F.trim(raw, F.lit(" \t\r\n"))
    quoted = t.startswith("'")
    inner = t.substr(F.lit(2), F.length(t) - 2)
    value = F.when(quoted, unescape(inner)).when(F.upper(t) == "NULL", F.lit(None)).otherwise(t)
    return {"value": value, "quoted": quoted}
