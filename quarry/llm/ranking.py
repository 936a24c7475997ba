"""Ranked lexical search: the documents that match a text best, by weighted term frequency.

The index is split by document. Each row is a shard: a run of documents with, for every term
in them, the documents that hold it and how often. It is built without a shuffle and grows
with the corpus. Search texts come in blocks, and every block meets every shard.

Within a shard, an item's lists are handled in two ways. The short ones are added up term by
term into accumulators. These then act as one more list with a known highest value beside the
long lists, which are walked document by document: a document is looked up in a long list only
while the highest values of the lists left could still lift it among the best so far. The
best so far carry over from shard to shard of a task, so later shards skip more. No document
that belongs to the result is ever skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm import words
from quarry.workspace import shared_dir

BLOCK_ITEMS = 4096  # search texts that travel together
BLOCK_TERMS = 1 << 18  # terms whose documents are counted together
SHORT_SHARE = 0.25  # short lists: together at most this share of an item's postings
_SHARD = "n_docs bigint, n_terms bigint, doc_ids binary, sizes binary, terms binary, counts binary, docs binary, tfs binary"
_NONE = np.zeros(0, dtype=np.int64)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of about 2 MB of text.

    Takes ``doc_id, text``; rows without a doc_id are left out, since a result could not name
    them. Terms are runs of characters other than ASCII punctuation, spaces and control
    characters; A-Z count as a-z. A null or empty text has no terms. ``n_docs`` counts the
    documents with at least one term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in words.slices(batch.column("text")):
                found = words.find_words(data, bounds, words.ALPHANUMERIC)
                sizes = np.diff(found.first)
                terms, rank = np.unique(words.hash_words(data, found), return_inverse=True)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                cells, tfs = np.unique(rank * len(sizes) + owner, return_counts=True)
                counts = np.bincount(cells // len(sizes), minlength=len(terms))
                columns = [
                    (batch.column("doc_id")[a:b].to_numpy(), "<i8"), (sizes, "<i8"), (terms, "<u8"), (counts, "<u4"),
                    (cells % len(sizes), "<u2"), (tfs, "<u4"),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([np.count_nonzero(sizes)], pa.int64()), pa.array([sizes.sum()], pa.int64()),
                        *(pa.array([values.astype(kind).tobytes()], pa.binary()) for values, kind in columns),
                    ],
                    ["n_docs", "n_terms", "doc_ids", "sizes", "terms", "counts", "docs", "tfs"],
                )

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, _SHARD)


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times``: the terms of each item; repeated rows count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in words.slices(batch.column("text")):
                found = words.find_words(data, bounds, words.ALPHANUMERIC)
                owner = np.repeat(np.arange(a, b), np.diff(found.first))
                terms = words.hash_words(data, found).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(terms)], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.where("item_id is not null").select("item_id", "text").distinct()
    found = rows.mapInArrow(run, f"item_id {kind}, term bigint")
    return found.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _document_counts(index: DataFrame, asked: DataFrame) -> DataFrame:
    """``term, df``: in how many documents each term of ``asked`` occurs; unknown terms are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, counts, wanted in zip(*(batch.column(c) for c in ("terms", "counts", "wanted")), strict=True):
                terms = np.frombuffer(terms.as_buffer(), "<u8")
                _, at, _ = np.intersect1d(terms, wanted.values.to_numpy().view(np.uint64), return_indices=True)
                found = np.frombuffer(counts.as_buffer(), "<u4")[at].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms[at].view(np.int64)), pa.array(found)], ["term", "df"])

    block = F.pmod(F.xxhash64("term"), F.lit(asked.count() // BLOCK_TERMS + 1))
    wanted = asked.select("term").distinct().groupBy(block).agg(F.collect_list("term").alias("wanted")).select("wanted")
    met = index.select("terms", "counts").crossJoin(wanted)
    return met.mapInArrow(run, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))


class _Shard:
    """The lists of one shard with the value of each posting."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        size = np.frombuffer(row["sizes"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.ends = np.cumsum(np.frombuffer(row["counts"], "<u4").astype(np.int64))
        self.docs = np.frombuffer(row["docs"], "<u2")
        self.tfs = np.frombuffer(row["tfs"], "<u4")
        self.length = 75 + (25 * size * n_docs) // max(n_terms, 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that hold a term, the value of each, and the highest of these values."""
        if term not in self.lists:
            at = int(np.searchsorted(self.terms, np.uint64(term % (1 << 64))))
            low, high = 0, 0
            if at < len(self.terms) and int(self.terms[at]) == term % (1 << 64):
                low, high = (int(self.ends[at - 1]) if at else 0), int(self.ends[at])
            docs, tf = self.docs[low:high], self.tfs[low:high].astype(np.int64)
            values = (1_000_000_000 * tf) // (1000 * tf + 12 * self.length[docs])
            self.lists[term] = docs, values, int(values.max(initial=0))
        return self.lists[term]

    def best(self, terms: list[int], weights: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and doc_ids of all documents whose score is at least ``least``, and above 0."""
        lists = [(w, *self.postings(t)) for t, w in zip(terms, weights, strict=True)]
        lists = sorted((x for x in lists if len(x[1])), key=lambda x: len(x[1]))
        total = np.zeros(len(self.doc_ids), dtype=np.int64)
        spare = SHORT_SHARE * sum(len(x[1]) for x in lists)
        short = 0
        while short < len(lists) and len(lists[short][1]) <= spare:
            weight, docs, values, _ = lists[short]
            total[docs] += weight * values
            spare -= len(docs)
            short += 1
        # The accumulators and the long lists, by the most that each can add.
        sources = [(int(total.max(initial=0)), None)] + [(x[0] * x[3], x) for x in lists[short:]]
        sources.sort(key=lambda s: s[0])
        below = np.cumsum([bound for bound, _ in sources])
        # Documents found only in the first sources cannot reach the limit together.
        skipped = int(np.searchsorted(below, max(least, 1)))
        if skipped == len(sources):
            return _NONE, _NONE
        seen = np.zeros(len(self.doc_ids), dtype=bool)
        score = np.zeros(len(self.doc_ids), dtype=np.int64)
        for _, source in sources[skipped:]:
            if source is None:
                seen |= total > 0
                score += total
            else:
                weight, docs, values, _ = source
                seen[docs] = True
                score[docs] += weight * values
        candidates = np.flatnonzero(seen)
        score = score[candidates]
        for k in range(skipped - 1, -1, -1):
            hopeful = score + below[k] >= least
            candidates, score = candidates[hopeful], score[hopeful]
            source = sources[k][1]
            if source is None:
                score = score + total[candidates]
            else:
                weight, docs, values, _ = source
                at = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
                score = score + np.where(docs[at] == candidates, weight * values[at], 0)
        keep = score >= max(least, 1)
        return score[keep], self.doc_ids[candidates[keep]]


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Takes ``item_id, text`` of the items. Equal scores rank by ascending doc_id; documents that
    share no weighted term with an item are not listed, so an item may have fewer than ``k`` rows
    or none. Items with equal item_id are one item with the terms of all their different texts;
    rows without an item_id are left out. A task keeps ``k`` results for each item.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where N counts documents with terms.
    Its frequency saturates, the sooner the shorter the document.
    """
    n_docs, n_terms = (int(x or 0) for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    asked = _item_terms(items).checkpoint()
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("df") + 1))).cast("bigint") * F.col("times")
    weighted = asked.join(_document_counts(index, asked), "term").select("item_id", "term", weight.alias("weight"))
    id_type = items.schema["item_id"].dataType
    arrow_type = to_arrow_type(id_type)
    per_item = weighted.where("weight > 0").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    n_blocks = per_item.count() // BLOCK_ITEMS + 1
    blocks = (
        per_item.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("item_id", "terms")).alias("items"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_of: dict[int, list] = {}
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = row.column("block")[0].as_py()
                if block not in asked_of:
                    asked_of[block] = [
                        (x["item_id"], [t["term"] for t in x["terms"]], [t["weight"] for t in x["terms"]])
                        for x in row.column("items")[0].as_py()
                    ]
                shard = _Shard({c: row.column(c)[0].as_buffer() for c in ("doc_ids", "sizes", "terms", "counts", "docs", "tfs")}, n_docs, n_terms)
                for at, (_, terms, weights) in enumerate(asked_of[block]):
                    scores, ids = best.get((block, at), (_NONE, _NONE))
                    found = shard.best(terms, weights, int(scores[-1]) if len(scores) == k else 1)
                    if len(found[0]):
                        scores, ids = np.concatenate([scores, found[0]]), np.concatenate([ids, found[1]])
                        order = np.lexsort((ids, -scores))[:k]
                        best[block, at] = scores[order], ids[order]
        for (block, at), (scores, ids) in best.items():
            item = pa.array([asked_of[block][at][0]] * len(ids), arrow_type)
            yield pa.RecordBatch.from_arrays([item, pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = index.drop("n_docs", "n_terms").crossJoin(blocks).mapInArrow(run, f"item_id {id_type.simpleString()}, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``search`` on an index of ``docs`` that is kept in the shared checkpoint folder."""
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/quarry/ranking-{uuid.uuid4().hex[:16]}"
    build_index(docs).write.parquet(folder)
    return search(spark.read.schema(_SHARD).parquet(folder), items, k)
