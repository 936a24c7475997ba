"""Word boundaries and word hashes of whole Arrow text columns, computed with numpy.

A column's UTF-8 bytes are handled as one flat array. Every separator used here is an
ASCII byte, and UTF-8 never uses ASCII bytes inside other characters, so splitting the
bytes equals splitting the characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text handled at a time; a longer document is a slice of its own
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

# [^\x20\x09-\x0D]+
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ on text whose A-Z are lower-cased
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


class Words(NamedTuple):
    """Words of a run of documents: their byte ranges and where each document's begin."""

    start: np.ndarray  # byte offset of each word
    end: np.ndarray
    first: np.ndarray  # documents + 1 indexes into start: document i has first[i]:first[i+1]


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents: ``(from, to, bytes, offsets)``; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(bounds, bounds[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts), begin + 65_535)
        yield begin, end, data[bounds[begin] : bounds[end]], bounds[begin : end + 1] - bounds[begin]
        begin = end


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word crosses from one document into the next."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    begins[cuts] = inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        values = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        values[0] = 1
        table = np.cumprod(values, dtype=np.uint64)
        if size <= SLICE_BYTES + 1:
            _powers[base] = table
    return table


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word, A-Z counting as a-z; equal words have equal hashes."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * _power_table(_STEP, len(data))[: len(data)], out=sums[1:])
    moved = (sums[words.end] - sums[words.start]) * _power_table(_STEP_INVERSE, len(data))[words.start]
    return mix(moved + (words.end - words.start).astype(np.uint64))


def hash_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``width`` words, and the document of each.

    A document with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    weights = [np.uint64(pow(_STEP, j + 1, 1 << 64)) for j in range(width)]
    reach = len(hashes) - width + 1
    total = np.zeros(max(reach, 0), dtype=np.uint64)
    for j in range(width if reach > 0 else 0):
        total += hashes[j : j + reach] * weights[j]
    doc = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(max(reach, 0)) + width <= first[1:][doc[: max(reach, 0)]]
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = [sum((int(hashes[first[d] + j]) * int(weights[j]) for j in range(counts[d])), int(counts[d])) % (1 << 64) for d in short]
    values = mix(np.concatenate([total[whole], np.array(few, dtype=np.uint64)]))
    return values, np.concatenate([doc[: len(total)][whole], short])
