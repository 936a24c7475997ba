"""Positional inverted index of a corpus, and phrase and proximity search on it.

The index is split by document: each row is a shard that covers a run of documents and
holds the position list of every term in them, so it is built and searched without a
shuffle and grows with the corpus. A phrase is looked up from its rarest term: the
positions of that term, moved back by its place in the phrase, are the possible starts,
and the moved lists of the other terms, next rarest first, are intersected with them.
Phrases come in blocks of bounded size; every block meets every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

WINDOW_WORDS = 10
BLOCK_ITEMS = 4096  # test items searched for at a time
_POSITION = np.uint64(32)

_SHARD = "doc_ids array<bigint>, first binary, terms binary, counts binary, positions binary"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of about 2 MB of text, with the positions of all its terms.

    Takes ``doc_id, text``. Words are runs of characters other than ASCII punctuation,
    spaces and control characters; A-Z count as a-z. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in words.slices(batch.column("text")):
                found = words.find_words(data, bounds, words.ALPHANUMERIC)
                hashes = words.hash_words(data, found)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("doc_id")[a:b].to_pylist()], pa.list_(pa.int64())),
                        *(pa.array([x.tobytes()], pa.binary()) for x in (
                            found.first.astype("<i8"), terms.astype("<u8"), counts.astype("<u4"), order.astype("<u4"),
                        )),
                    ],
                    ["doc_ids", "first", "terms", "counts", "positions"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _SHARD)


def _phrase_blocks(items: DataFrame, width: int) -> DataFrame:
    """The phrases of ``item_id, text`` packed into few rows: names, item, length, terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ITEMS):
                part = batch.slice(at, BLOCK_ITEMS)
                names = part.column("item_id").to_pylist()
                item, size, terms = [], [], []
                for a, _, data, bounds in words.slices(part.column("text")):
                    found = words.find_words(data, bounds, words.ALPHANUMERIC)
                    hashes = words.hash_words(data, found)
                    for d in range(len(bounds) - 1):
                        own = hashes[found.first[d] : found.first[d + 1]]
                        for k in range(max(1, len(own) - width + 1) if len(own) else 0):
                            phrase = own[k : k + width]
                            item.append(a + d)
                            size.append(len(phrase))
                            terms.append(np.pad(phrase, (0, width - len(phrase))))
                packed = np.array(item, "<i4").tobytes(), np.array(size, "<i4").tobytes(), np.array(terms, "<u8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names], pa.list_(pa.string())), *(pa.array([x], pa.binary()) for x in packed)],
                    ["names", "item", "size", "phrases"],
                )

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        run, "names array<string>, item binary, size binary, phrases binary"
    )


class _Shard:
    """Position lists of one shard, ready for intersection."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.first = np.frombuffer(row["first"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        self.begin = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(row["positions"], "<u4")
        ranks = np.repeat(np.arange(len(self.terms), dtype=np.uint64), self.counts)
        self.postings = (ranks << _POSITION) | self.positions  # ascending

    def _next(self, rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Places in ``postings`` of each term's first position at or after ``position``."""
        return np.searchsorted(self.postings, (rank.astype(np.uint64) << _POSITION) | position.astype(np.uint64))

    def find(self, phrases: np.ndarray, sizes: np.ndarray, within: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, first and last word position of every match."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.terms) or not len(phrases):
            return none, none, none
        used = np.arange(phrases.shape[1]) < sizes[:, None]
        rank = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        which = np.flatnonzero(((self.terms[rank] == phrases) | ~used).all(axis=1))
        rank, used = rank[which], used[which]
        rarest = np.argsort(np.where(used, self.counts[rank], np.iinfo(np.int64).max), axis=1, kind="stable")
        rows = np.arange(len(which))
        lead = rank[rows, rarest[:, 0]]
        n = self.counts[lead]
        row = np.repeat(rows, n)
        at = np.repeat(self.begin[lead] - np.cumsum(n) + n, n) + np.arange(n.sum())
        anchor = self.positions[at].astype(np.int64)
        low, high = anchor.copy(), anchor.copy()
        start = anchor - rarest[row, 0]
        reach = anchor if within is None else np.maximum(anchor - within, self.first[self.document(anchor)])
        for k in range(1, phrases.shape[1]):
            place = rarest[row, k]
            needed = used[row, place]
            term = rank[row, place]
            if within is None:
                wanted = start + place
                at = np.minimum(self._next(term, np.maximum(wanted, 0)), len(self.postings) - 1)
                hit = (self.postings[at] == (term.astype(np.uint64) << _POSITION) | np.maximum(wanted, 0).astype(np.uint64)) & (wanted >= 0)
            else:
                at = np.minimum(self._next(term, reach), len(self.postings) - 1)
                nearest = (self.postings[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                hit = (self.postings[at] >> _POSITION == term.astype(np.uint64)) & (np.abs(nearest - anchor) <= within)
                low = np.where(hit & needed, np.minimum(low, nearest), low)
                high = np.where(hit & needed, np.maximum(high, nearest), high)
            keep = hit | ~needed
            row, start, anchor, reach, low, high = (x[keep] for x in (row, start, anchor, reach, low, high))
        if within is None:
            low, high = start, start + sizes[which][row] - 1
        same = self.document(low) == self.document(high) if len(low) else np.zeros(0, dtype=bool)
        return which[row][same], low[same], high[same]

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, position, side="right") - 1


def find_phrases(index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, within: int | None = None) -> DataFrame:
    """Matches of the items' phrases: ``doc_id, item_id, first_word, last_word``.

    A phrase is any ``width`` consecutive words of an item, or a shorter item as a whole;
    an item without words has none. By default words must follow each other exactly, and
    overlapping matches of an item are joined. With ``within``, every word must lie at most
    that many words from the phrase's rarest word, in any order (each word's first position
    in that reach counts).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                shard = _Shard(row)
                sizes = np.frombuffer(row["size"], "<i4").astype(np.int64)
                phrases = np.frombuffer(row["phrases"], "<u8").reshape(-1, width)
                phrase, low, high = shard.find(phrases, sizes, within)
                item, doc = np.frombuffer(row["item"], "<i4")[phrase], shard.document(low)
                order = np.lexsort((low, item, doc))
                item, doc, low, high = item[order], doc[order], low[order], high[order]
                spans: list[list] = []
                for d, i, a, b in zip(doc.tolist(), item.tolist(), low.tolist(), high.tolist(), strict=True):
                    if spans and spans[-1][:2] == [d, i] and a <= spans[-1][3] + 1:
                        spans[-1][3] = max(b, spans[-1][3])
                    else:
                        spans.append([d, i, a, b])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard.doc_ids[d] for d, *_ in spans], pa.int64()),
                        pa.array([row["names"][i] for _, i, *_ in spans], pa.string()),
                        pa.array([a - int(shard.first[d]) for d, _, a, _ in spans], pa.int64()),
                        pa.array([b - int(shard.first[d]) for d, _, _, b in spans], pa.int64()),
                    ],
                    ["doc_id", "item_id", "first_word", "last_word"],
                )

    return index.crossJoin(_phrase_blocks(items, width)).mapInArrow(
        run, "doc_id bigint, item_id string, first_word bigint, last_word bigint"
    )


def word_counts(index: DataFrame) -> DataFrame:
    """``doc_id, n_words`` of every indexed document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, first in zip(batch.column("doc_ids"), batch.column("first"), strict=True):
                counts = np.diff(np.frombuffer(first.as_buffer(), "<i8"))
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(counts)], ["doc_id", "n_words"])

    return index.select("doc_ids", "first").mapInArrow(run, "doc_id bigint, n_words bigint")


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats the test items.

    Returns ``doc_id, n_words, n_hit`` (words inside any matching phrase), ``item_ids`` (the
    matching items, sorted as strings) for every document; rows that share a doc_id each
    get the matches of all of them. The index is kept in the shared checkpoint folder
    while it is searched.
    """
    index = build_index(docs).checkpoint()
    spans = find_phrases(index, items, width)
    # Words covered by several spans count once: each span adds what lies past all before it.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("first_word", "last_word"))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["last_word"] - F.greatest(s["end"], x["first_word"] - 1), F.lit(0))).alias("n"),
            F.greatest(s["end"], x["last_word"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    hits = spans.groupBy("doc_id").agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return word_counts(index).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
