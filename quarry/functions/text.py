"""Tokens and literal matching on text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Pieces of a line between U+0020 spaces, as ``String.split(" ")`` gives them.

    Leading and inner empty pieces are kept, trailing ones dropped; an empty line is one
    empty token and a line of only spaces has none. Tabs and ``\\r`` stay in tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when((line != "") & (F.rtrim(line) == ""), F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(line), " ", -1))
    )


_ESCAPE_CANDIDATES = "\\!#~^|@\u0001\u0002\u0003"


def like_no_escape(col: Column, pattern: str) -> Column:
    """SQL LIKE where ``%`` and ``_`` are the only special characters.

    Spark's LIKE treats ``\\`` as an escape; we hand it an escape character the pattern
    does not use, so every other character matches itself. Simple patterns still become
    prefix, suffix or substring tests that reach the Parquet scan.
    """
    for esc in _ESCAPE_CANDIDATES:
        if esc not in pattern:
            return F.like(col, F.lit(pattern), F.lit(esc))
    # Every candidate occurs in the pattern: fall back to an anchored regex.
    regex = "".join(
        ".*" if ch == "%" else "." if ch == "_" else _regex_quote(ch) for ch in pattern
    )
    return col.rlike(f"(?s)^{regex}\\z")


def _regex_quote(ch: str) -> str:
    return "\\" + ch if ch in ".^$*+?()[]{}|\\-/" else ch
