"""Exact token counts at every prefix of a text, for a sentencepiece BPE model.

The counts come from a dynamic program over the prefixes. The tokens of a prefix are those of a
shorter prefix and one last token, and BPE never gives two neighbours that it would not give if
they stood alone. So the last token is the only piece of the vocabulary that ends there and may
follow the last token of the prefix before it; whether it may is asked of the model once per pair.

A unit is a run of spaces with the word after it. No piece of the supported models has a space
after another character, so units are counted by themselves, once per worker for frequent ones,
and added up. The table of counts then answers how many tokens any prefix has and how much of a
text fits a token budget, without encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"  # how sentencepiece writes a space
_UNIT = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_MOST_KEPT = 400_000  # distinct units, and pairs of tokens, remembered by a worker
_LONGEST_KEPT = 64
_RUN_CHARS = 4_000_000  # characters of the texts whose units are counted together
_ALONE = "\n"  # no piece holds it, so what follows it is encoded by itself


class PrefixCounter:
    """Token counts of text prefixes by the model file ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._pieces = {model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(_SPACE in p.lstrip(_SPACE) or _ALONE in p for p in self._pieces):
            raise ValueError("the model has pieces that reach over a space or a line break")
        # Every beginning of a piece, and whether it is one itself.
        self._heads = {p[:n]: p[:n] in self._pieces for p in self._pieces for n in range(1, len(p) + 1)}
        self._longest = max(map(len, self._pieces))
        self._lead = len(model.encode(_ALONE))
        self._follows: dict[tuple[str, str], bool] = {}
        self._units: dict[str, bytes] = {}

    def _spelled(self, token: str) -> list[str]:
        """A piece as itself; a character that no piece holds as its bytes."""
        return [token] if token in self._pieces else [f"<0x{b:02X}>" for b in token.encode()]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether the model cuts the two, put together, exactly between them."""
        found = self._model.encode(_ALONE + before + piece, out_type=str)[self._lead :]
        if len(self._follows) >= _MOST_KEPT:
            self._follows.clear()
        known = self._follows[before, piece] = found == (self._spelled(before) if before else []) + self._spelled(piece)
        return known

    def _extend(self, unit: str, counts: array, last: list[str]) -> None:
        """Add count and last token of every prefix of ``unit`` that is longer than those held."""
        heads, follows, done = self._heads, self._follows, len(last) - 1
        # Where a piece may have begun that is not at its end yet.
        open_starts = [start for start in range(max(0, done - self._longest), done) if unit[start:done] in heads]
        for end, character in enumerate(unit[done:], done + 1):
            still_open, size = [], 0
            for start in open_starts:
                piece = unit[start:end]
                whole = heads.get(piece)
                if whole is None:
                    continue
                still_open.append(start)
                if whole and not size:
                    pair = (last[start], piece)
                    if follows[pair] if pair in follows else self._may_follow(*pair):
                        size, begin, token = 1, start, piece
            if character in heads:
                still_open.append(end - 1)
            if not size:  # then the character is a token by itself
                size, begin, token = len(self._spelled(character)), end - 1, character
            open_starts = still_open
            counts.append(counts[begin] + size)
            last.append(token)

    def _count_units(self, units: set[str]) -> dict[str, bytes]:
        """Tokens of each prefix of the units, from one character on, as 32-bit numbers.

        In order, each unit goes on from the prefix that it shares with the one before it.
        """
        found, before, counts, last = {}, "", array("i", [0]), [""]
        for unit in sorted(units):
            shared = 0
            for a, b in zip(before, unit, strict=False):
                if a != b:
                    break
                shared += 1
            del counts[shared + 1 :], last[shared + 1 :]
            self._extend(unit, counts, last)
            found[unit] = counts[1:].tobytes()
            before = unit
        return found

    def tables(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """For each text, the tokens of its first 0, 1, 2, ... code points, up to all of them."""
        run: list[list[str]] = []
        size = 0
        for text in texts:
            # The model puts a space before each text.
            run.append(_UNIT.findall(_SPACE + text.replace(" ", _SPACE)))
            size += len(text)
            if size >= _RUN_CHARS:
                yield from self._tables(run)
                run, size = [], 0
        yield from self._tables(run)

    def _tables(self, run: list[list[str]]) -> list[np.ndarray]:
        known = self._units
        new = self._count_units({u for units in run for u in units if u not in known})
        out = []
        for units in run:
            found = [known.get(u) or new[u] for u in units]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            counts = np.frombuffer(b"".join(found), dtype=np.int32).copy()
            totals = counts[np.cumsum(sizes) - 1]
            counts += np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)
            counts[0] = 0  # the model's own space is no token of an empty prefix
            out.append(counts)
        if len(known) + len(new) > _MOST_KEPT:
            known.clear()
        known.update((u, c) for u, c in new.items() if len(u) <= _LONGEST_KEPT)
        return out


def fitting_chars(table: np.ndarray, budget: int) -> int:
    """Code points of the longest prefix that has at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the last place within the budget counts.
    """
    if table[-1] <= budget:
        return len(table) - 1
    return int(np.flatnonzero(table <= max(budget, 0))[-1])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model_path: str, budget: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fitting_chars`` of every whole text; a null text counts as empty.

    ``fitting_chars`` is the length of the longest prefix within ``budget`` tokens. ``model_path``
    must be readable on every executor. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path)
        for batch in batches:
            totals, fitting = [], []
            for table in count.tables(t.as_py() or "" for t in batch.column("text")):
                totals.append(int(table[-1]))
                fitting.append(fitting_chars(table, budget))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "fitting_chars"],
            )

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", size.alias("n_bytes")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint"
    )


def prefix_tables(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, prefix_tokens``: the token counts of all prefixes, to be stored and asked later.

    :func:`tokens_at` reads them. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path)
        for batch in batches:
            tables = count.tables(t.as_py() or "" for t in batch.column("text"))
            for doc_id, table in zip(batch.column("doc_id"), tables, strict=True):
                row = [pa.array([doc_id.as_py()], pa.int64()), pa.array([table], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(row, ["doc_id", "prefix_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, prefix_tokens array<int>")


def tokens_at(n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` code points, from ``prefix_tokens``; longer than the text: all."""
    return F.element_at("prefix_tokens", (F.least(n_chars, F.size("prefix_tokens") - 1) + 1).cast("int"))


def truncate(docs: DataFrame, model_path: str, budget: int) -> DataFrame:
    """``doc_id, text, n_tokens``: the longest prefix of each text within ``budget`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path)
        for batch in batches:
            texts, totals = [], []
            whole = [t.as_py() or "" for t in batch.column("text")]
            for text, table in zip(whole, count.tables(whole), strict=True):
                n = fitting_chars(table, budget)
                texts.append(text[:n])
                totals.append(int(table[n]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64())],
                ["doc_id", "text", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, text string, n_tokens bigint"
    )
