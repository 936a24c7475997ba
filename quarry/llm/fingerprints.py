"""Fingerprints of whole texts that stay alike under edits.

Every text is read by the same random walks (the CGK embedding): at step ``j`` on character
``c`` a shared random bit decides whether the walk stays or moves on. After an insertion
or deletion two walks fall back into step, so texts at a small edit distance give outputs at
a small Hamming distance. The outputs are sampled at fixed steps, a fixed number for each
doubling of the length, and each sample is one hexadecimal digit of a hash of the four
characters that end there. Fingerprints thus grow with the logarithm of the length and can be compared
digit by digit. Near copies are found by bands of digits and verified on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WALKS = 2
PER_OCTAVE = 32  # samples per doubling of the walk; the first 32 steps are all sampled
BAND = 8  # digits in a band
_PERIOD = 4096
_RUN_CHARS = 40_000_000  # characters walked over at a time, two bytes each
_PIECE_CHARS = 2_000_000
_FEW = 20  # texts left at which a plain loop beats array steps
_EMPTY_ID = -(1 << 63)


@lru_cache(maxsize=1)
def _coins() -> np.ndarray:
    """Random bits by walk, step and character class; class 0 ends a text and never moves."""
    coins = np.random.default_rng(20).integers(0, 2, (WALKS, _PERIOD, 256), dtype=np.uint8)
    coins[:, :, 0] = 0
    return coins


@lru_cache(maxsize=1)
def _sites() -> tuple[np.ndarray, np.ndarray]:
    """Sampled steps, ascending, and how many steps each stands for."""
    rng = np.random.default_rng(21)
    steps, weights = [np.arange(PER_OCTAVE)], [np.ones(PER_OCTAVE)]
    for octave in range(5, 40):
        width = (1 << octave) // PER_OCTAVE
        steps.append((1 << octave) + np.arange(PER_OCTAVE) * width + rng.integers(0, width, PER_OCTAVE))
        weights.append(np.full(PER_OCTAVE, float(width)))
    return np.concatenate(steps), np.concatenate(weights)


def _walk(classes: np.ndarray, digits: np.ndarray, start: np.ndarray, end: np.ndarray, coins: np.ndarray) -> list[bytes]:
    """Digits that one walk samples from each text, all texts moving in step."""
    sites = _sites()[0].tolist()
    at, stop, row = start[end > start], end[end > start], np.flatnonzero(end > start)
    taken: list[tuple[np.ndarray, np.ndarray]] = []
    step = used = 0
    while len(at) > _FEW:
        taken.append((row, digits[at]))
        used += 1
        for step in range(step, sites[used]):
            at += coins[step % _PERIOD].take(classes.take(at))
            if step % 128 == 0 and len(at) > _FEW:
                live = at < stop
                at, stop, row = at[live], stop[live], row[live]
        step = sites[used]
        live = at < stop
        at, stop, row = at[live], stop[live], row[live]
    if len(at):
        rows = [bytes(r) for r in coins]
        for i, place, last in zip(row.tolist(), at.tolist(), stop.tolist(), strict=True):
            text = classes[place : last + 1].tobytes()
            found, now, k, done = [], 0, used, step
            while now < len(text) - 1:
                found.append(place + now)
                k += 1
                while done < sites[k]:
                    upto = min(sites[k], done - done % _PERIOD + _PERIOD)
                    for flips in rows[done % _PERIOD : (upto - 1) % _PERIOD + 1]:
                        now += flips[text[now]]
                    done = upto
            taken.append((np.full(len(found), i), digits[found]))
    if not taken:
        return [b""] * len(start)
    owner = np.concatenate([r for r, _ in taken])
    by_text = np.argsort(owner, kind="stable")
    text = np.concatenate([d for _, d in taken])[by_text].tobytes()
    cuts = np.searchsorted(owner[by_text], np.arange(len(start) + 1)).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _runs(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Consecutive texts of ``chars`` characters together, or one longer text."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def _encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Class of every character, and the digit of the four characters that end there."""
    codes = np.frombuffer(("\0\0\0".join(texts) + "\0\0\0").encode("utf-32-le"), dtype=np.uint32)
    stops = np.cumsum([len(t) + 3 for t in texts]) - 3
    mixed = codes * np.uint32(0x9E3779B1)
    classes = ((mixed >> np.uint32(16)) % np.uint32(255) + np.uint32(1)).astype(np.uint8)
    for k in (0, 1, 2):
        classes[stops + k] = mixed[stops + k] = 0
    window = mixed.copy()
    for k in (1, 2, 3):
        window[k:] += mixed[:-k] * np.uint32(2 * k + 1)
    window = (window ^ (window >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return classes, np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[window >> np.uint32(28)]


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Fingerprint of each text: its digits by walk, joined by ``-``; empty for no text."""
    out: list[str] = []
    for run in _runs(texts, _RUN_CHARS):
        classes, digits = (np.concatenate(x) for x in zip(*map(_encode, _runs(run, _PIECE_CHARS)), strict=True))
        stops = np.cumsum([len(t) + 3 for t in run]) - 3
        starts = np.concatenate([[0], stops[:-1] + 3])
        walks = [_walk(classes, digits, starts, stops, coins) for coins in _coins()]
        out += [b"-".join(w).decode() if w[0] else "" for w in zip(*walks, strict=True)]
    return out


def likeness(one: str, other: str) -> float:
    """Share of the text that two fingerprints have in common, 0 to 1.

    Each digit counts for the steps it stands for, agreement by chance is taken off, and the
    walk on which the texts agree best decides. Two empty texts are alike.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    best = 0.0
    for a, b in zip(one.split("-"), other.split("-"), strict=True):
        n, most = min(len(a), len(b)), max(len(a), len(b))
        if n:
            weights = _sites()[1]
            same = np.frombuffer(a[:n].encode(), np.uint8) == np.frombuffer(b[:n].encode(), np.uint8)
            best = max(best, float(weights[:n][same].sum() / weights[:most].sum()))
    return max(0.0, (best - 1 / 16) / (15 / 16))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprint_texts([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Verified links ``doc_id, copy_of, likeness`` between near copies of ``fingerprints``.

    Documents that agree on a band of digits, taken from the last two doublings they reach,
    are compared with the smallest doc_id of that band on their whole fingerprints. Empty
    texts have no bands.
    """
    walk = F.posexplode(F.split("fingerprint", "-")).alias("walk", "digits")
    reach = F.floor(F.length("digits") / PER_OCTAVE)
    bands = F.transform(
        F.sequence(F.greatest(reach - 2, F.lit(0)) * (PER_OCTAVE // BAND), F.greatest(F.ceil(F.length("digits") / BAND) - 1, F.lit(0))),
        lambda i: F.struct(i.alias("band"), F.substring("digits", (i * BAND + 1).cast("int"), F.lit(BAND)).alias("value")),
    )
    keyed = (
        prints.where("fingerprint <> ''").select("doc_id", walk)
        .select("doc_id", "walk", F.explode(bands).alias("b")).select("doc_id", "walk", "b.band", "b.value")
    )
    key = ["walk", "band", "value"]
    first = keyed.groupBy(*key).agg(F.min("doc_id").alias("copy_of"))
    pairs = keyed.join(first, key).where("doc_id <> copy_of").select("doc_id", "copy_of").distinct()
    other = prints.select(F.col("doc_id").alias("copy_of"), F.col("fingerprint").alias("other"))
    compared = pairs.join(prints.select("doc_id", "fingerprint"), "doc_id").join(other, "copy_of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [likeness(a, b) for a, b in zip(batch.column("fingerprint").to_pylist(), batch.column("other").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy_of"), pa.array(alike, pa.float64())], ["doc_id", "copy_of", "likeness"]
            )

    return compared.mapInArrow(run, "doc_id bigint, copy_of bigint, likeness double").where(F.col("likeness") >= least)


def with_following(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id in ranges, each range closed by its follower.

    Returns ``slot, guest, doc_id, text`` sorted inside each partition. The first document
    of the next range (after the last: of the first range) is added to the end of a range
    as a guest, so every document is directly before the one that follows it. Only one id
    per range is collected. A null doc_id comes last; equal ids are ordered by text.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_EMPTY_ID))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(key.alias("key")).repartitionByRange(ranges, "key")
    tops = np.array(sorted({r.top for r in ids.groupBy(F.spark_partition_id()).agg(F.max("key").alias("top")).collect()}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def slots(keys):
        slot = np.searchsorted(tops, keys)
        guest = tops[slot] == keys
        return type(keys)([[s, (s + 1) % len(tops)] if g else [s] for s, g in zip(slot.tolist(), guest.tolist(), strict=True)])

    slots = slots.asNondeterministic()  # keeps Spark from running it once for each use
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), slots(key).alias("s"))
        .select(F.posexplode("s").alias("guest", "slot"), "doc_id", "text")
        .repartition("slot")
        .sortWithinPartitions("slot", "guest", F.col("doc_id").desc_nulls_last(), "text")
    )


def edit_trial(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its last third replaced by as many characters from the start of the
    following document (by descending doc_id). Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``; a null text counts as empty.
    """
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = held + list(zip(*(batch.column(c).to_pylist() for c in ("slot", "guest", "doc_id", "text")), strict=True))
            held = rows[-1:]
            own = [i for i in range(len(rows) - 1) if not rows[i][1]]
            texts = [r[3] for r in rows]
            edited = []
            for i in own:
                cut = len(texts[i]) // 3
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            prints = fingerprint_texts(texts + edited)
            changed = prints[len(texts) :]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows[i][2] for i in own], pa.int64()),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array([prints[i] for i in own], pa.string()),
                    pa.array(changed, pa.string()),
                    pa.array([likeness(prints[i], c) for i, c in zip(own, changed, strict=True)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return with_following(docs).select("slot", "guest", "doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
