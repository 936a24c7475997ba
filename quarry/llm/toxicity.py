"""Toxicity scores from compression with two zstandard dictionaries.

One dictionary is trained on toxic texts: words are picked one by one so that together they
cover the toxic texts but not the ordinary ones. The other holds the words that ordinary
texts repeat. Each word of a document, with the space around it, is a window. It is
compressed with both dictionaries and counts as toxic when the toxic one needs less by a
calibrated share. A logistic curve, fitted on labelled documents that the dictionaries have
not seen, turns the toxic windows of a document into a probability.

Characters are widened to four bytes before compression. zstandard spends about three bytes
on any match, which would hide a match of a short word; on widened text it does not.
A distinct word is compressed once per task, however often it occurs.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm import words

DICTIONARY_WORDS = 2000  # the most a dictionary holds
SHORTEST = 3  # bytes of a word in the toxic dictionary
_MOST_KEPT = 1_000_000  # distinct words whose windows a task remembers
_WIDE = np.random.default_rng(5).integers(1 << 24, 1 << 32, 256, dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _widen(data: bytes | np.ndarray) -> bytes:
    return _WIDE[_LOWER[np.frombuffer(data, dtype=np.uint8)]].tobytes()


_GAP = _widen(b" ")


@dataclass
class ToxicityModel:
    toxic: bytes  # dictionary contents
    ordinary: bytes
    percent: int = 50  # by which the toxic dictionary must beat the other on a window
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def _compressors(self):
        import zstandard

        # The window must reach back over the whole dictionary; frames carry no header fields.
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=64, window_log=20, hash_log=16, chain_log=16, min_match=6,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        for content in (self.toxic, self.ordinary):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            yield zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress

    def gains(self, batches: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each batch of texts: the percentage that the toxic dictionary saves on each word,
        the text of each word, and the number of words of each text."""
        by_toxic, by_ordinary = self._compressors()
        known: dict[int, int] = {}
        for texts in batches:
            saved, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, bounds in words.slices(texts):
                found = words.find_words(data, bounds, words.ALPHANUMERIC)
                hashes, first, back = np.unique(words.hash_words(data, found), return_index=True, return_inverse=True)
                hashes, wide = hashes.tolist(), _widen(data)
                if len(known) > _MOST_KEPT:
                    known.clear()
                for h, s, e in zip(hashes, (found.start[first] * 4).tolist(), (found.end[first] * 4).tolist(), strict=True):
                    if h not in known:
                        window = _GAP + wide[s:e] + _GAP
                        known[h] = 100 - 100 * len(by_toxic(window)) // len(by_ordinary(window))
                saved.append(np.array([known[h] for h in hashes], dtype=np.int64)[back])
                counts.append(np.diff(found.first))
            n = np.concatenate(counts)
            yield np.concatenate(saved), np.repeat(np.arange(len(n)), n), n

    def scores(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Probability that each text is toxic; a text without words has no toxic window."""
        for found in self.gains(batches):
            yield 1 / (1 + np.exp(-np.clip(_features(*found, self.percent) @ np.array(self.weights), -30, 30)))


def _features(saved: np.ndarray, owner: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """Per text: one, the number of toxic windows (as a logarithm), and their share."""
    hits = np.bincount(owner[saved >= least], minlength=len(counts)).astype(float)
    return np.stack([np.ones(len(counts)), np.log1p(hits), np.minimum(20 * hits / np.maximum(counts, 1), 3)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights by Newton's method, and the loss."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum() + w @ penalty @ w / 2)


def _toxic_words(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[bytes]:
    """Words that cover the toxic texts and are 20 times as frequent there, the most telling first.

    A text counts a fifth less each time it is covered, so words that only a group of near
    copies shares are not picked. Picking stops when the next word would add less than half
    a percent of the texts, or three.
    """
    holders: dict[bytes, list[int]] = {}
    for i, spelled in enumerate(toxic):
        for word in spelled:
            if len(word) >= SHORTEST:
                holders.setdefault(word, []).append(i)
    least = max(3.0, len(toxic) / 200)
    elsewhere = Counter(w for spelled in ordinary for w in spelled)
    rate = (len(toxic) + 1) / (len(ordinary) + 1)
    left = [(-float(len(h)), w) for w, h in holders.items() if len(h) >= max(least, 20 * rate * elsewhere[w])]
    heapify(left)
    value, picked = np.ones(len(toxic)), []
    while left and len(picked) < DICTIONARY_WORDS:
        _, word = heappop(left)
        worth = float(value[holders[word]].sum())
        if worth < least:
            continue
        if left and (-worth, word) > left[0]:
            heappush(left, (-worth, word))
            continue
        picked.append(word)
        value[holders[word]] *= 0.8
    return picked


def _dictionary(held: list[bytes]) -> bytes:
    """Widened words between spaces, the first one last, where it is cheapest to refer to.

    zstandard wants eight bytes at least, so a letter that no word holds goes before them.
    """
    return _widen(b"\0 " + b" ".join(reversed(held)) + b" ")


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Make the dictionaries from two thirds of the texts and calibrate on the others.

    Copies of a text count once. Needs texts of both labels.
    """
    labelled = sorted({(t or "", int(y)) for t, y in zip(texts, toxic, strict=True)}, key=lambda r: hash_text(r[0]))
    spelled: tuple[list[set[bytes]], list[set[bytes]]] = ([], [])
    once: dict[bytes, bytes] = {}  # texts share the words that they have in common, which saves memory
    for text, y in (r for i, r in enumerate(labelled) if i % 3):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        found = words.find_words(data, np.array([0, len(data)]), words.ALPHANUMERIC)
        lower = _LOWER[data].tobytes()
        own = {lower[a:b] for a, b in zip(found.start.tolist(), found.end.tolist(), strict=True)}
        spelled[y].append({once.setdefault(w, w) for w in own})
    usual = Counter(w for own in spelled[0] for w in own)
    usual = [w for w, n in sorted(usual.items(), key=lambda x: (-x[1], x[0]))[:DICTIONARY_WORDS] if n > 2]
    model = ToxicityModel(_dictionary(_toxic_words(spelled[1], spelled[0])), _dictionary(usual))
    held = labelled[::3]
    y = np.array([label for _, label in held], dtype=float)
    (found,) = model.gains([pa.array([t for t, _ in held], pa.string())])
    fits = [(*_logistic(_features(*found, percent), y), percent) for percent in range(20, 80, 5)]
    weights, _, model.percent = min(fits, key=lambda f: f[1])
    model.weights = tuple(weights.tolist())
    return model


def hash_text(text: str) -> bytes:
    from hashlib import blake2b

    return blake2b(text.encode(), digest_size=8).digest()


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all labelled texts of one task, as one row."""
    texts, toxic = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        toxic += batch.column("toxic").to_pylist()
    model = fit(texts, toxic)
    columns = [
        pa.array([model.toxic], pa.binary()), pa.array([model.ordinary], pa.binary()),
        pa.array([model.percent], pa.int32()), pa.array([list(model.weights)], pa.list_(pa.float64())),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["toxic", "ordinary", "percent", "weights"])


def fit_on_sample(docs: DataFrame, labels: DataFrame, most: int = 3000) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents of each label, chosen by hash.

    ``labels`` has ``doc_id, toxic``; null labels are left out. One task fits the model on this
    sample, and only the model reaches the driver.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    # The ids are chosen first, so only the sample's texts are moved.
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    fitted = sample.repartition(1).mapInArrow(_fit_batches, "toxic binary, ordinary binary, percent int, weights array<double>").collect()
    if not fitted:  # an empty sample may have no task
        return fit([], [])
    return ToxicityModel(bytes(fitted[0].toxic), bytes(fitted[0].ordinary), fitted[0].percent, tuple(fitted[0].weights))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = deque(), (ids.append(b.column("doc_id")) or b.column("text") for b in batches)
        for scores in model.scores(texts):
            yield pa.RecordBatch.from_arrays([ids.popleft(), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all columns and ``score``, which replaces a column of that name."""
    kept = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = deque(), (held.append(b) or b.column("text") for b in batches)
        for scores in model.scores(texts):
            batch = held.popleft()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
