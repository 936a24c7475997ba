"""Expressions for versioned wide-column cells.

A cell is (table_name, row_key, family, qualifier); its stored rows are its versions.
Strings compare by UTF-8 bytes, which is Spark's default string order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL = ["table_name", "row_key", "family", "qualifier"]
CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "version", "value"]

# Largest value a put may write, in UTF-8 bytes.
MAX_VALUE_BYTES = 500_000


def is_blank(value: str | None) -> bool:
    """NULL, empty or only white space: such a filter argument turns the filter off."""
    return value is None or value.strip() == ""


def lower_each(text: Column) -> Column:
    """Lower case letter by letter: neither the end of a word nor a dotted capital I changes the result."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def render_entries(entries: Column) -> Column:
    """``{k=v, k=v}`` from an array of (key, value) structs already in key order."""
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(e.getField("key"), F.lit("="), e.getField("value"))),
        ", ",
    )
    return F.concat(F.lit("{"), body, F.lit("}"))
