"""Find the licence that a document's paragraphs state.

A paragraph is a run of lines without an empty one between; its lines are also judged one by
one. A logistic regression over hashed words and word pairs sorts both into licence
families. It is trained on varied wordings of the notices below and, as the unknown class, on
paragraphs of the corpus. The least probability of any licence that counts as a find is
calibrated on corpus paragraphs held out from training. The likeliest family of which a notice
has most of its words there, in order, and names the same variant, is reported. A paragraph that
merely sounds like a licence, or names a variant without a notice here, stays unknown.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

# Notices by SPDX name of the licence. The opening that both BSD licences share counts as 3-Clause.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 2.1"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["licensed under the Mozilla Public License, version 2.0", "subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Words that tell the variants of a licence apart.
_VARIANTS = {"affero", "lesser", "library", "nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike", "1", "2", "3", "4"}
FAMILIES = list(NOTICES)
_OPENINGS = ["", "This work is", "This software is", "This document is", "The text is", "All content is", "Copyright holder.", "Code is"]
_CLOSINGS = ["", "All rights reserved.", "See the LICENSE file.", "unless stated otherwise"]

FEATURES = 1 << 16
CONFIRMED = 0.8  # share of a notice's words that a paragraph must have in order
FALSE_FINDS = 1e-3  # most corpus paragraphs that may pass the probability alone


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, words.Words]:
    """Hashed words and word pairs of each paragraph, and the paragraph of each."""
    found = words.find_words(data, bounds, words.ALPHANUMERIC)
    hashes = words.hash_words(data, found)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(found.first))
    pair = owner[1:] == owner[:-1]
    pairs = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[pair]
    keys = np.concatenate([hashes, pairs]) % np.uint64(FEATURES)
    return keys.astype(np.int64), np.concatenate([owner, owner[1:][pair]]), found


def _probabilities(weights: np.ndarray, keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Probability of each family and, last, of none. Features count by their mean."""
    size = np.maximum(np.bincount(owner, minlength=n), 1)
    logits = np.stack([np.bincount(owner, w[keys], n) / np.sqrt(size) for w in weights], axis=1)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass
class LicenseModel:
    weights: np.ndarray  # families and none x features
    least: float  # probability from which a family counts

    def find(self, texts: pa.Array) -> Iterator[list[tuple[str, int]]]:
        """For each text the families found and the line where the notice or its paragraph begins."""
        for a, b, data, bounds in words.slices(texts):
            lines = np.union1d(bounds, np.flatnonzero(data == 0x0A) + 1)
            filled = np.diff(words.find_words(data, lines, words.ALPHANUMERIC).first) > 0
            opens = filled & ~np.concatenate([[False], filled[:-1]])
            paragraphs = np.union1d(bounds, lines[:-1][opens])
            out: list[dict[tuple[str, int], None]] = [{} for _ in range(b - a)]
            for cuts in (lines, paragraphs):
                for begin, end in self._suspects(data, cuts):
                    family = self._family(data[begin:end])
                    doc = int(np.searchsorted(bounds, begin, side="right")) - 1
                    first, last = np.searchsorted(lines, [begin, end]) - np.searchsorted(lines, bounds[doc])
                    # A paragraph adds nothing to the lines in it that state the same licence.
                    if family and not any((family, k) in out[doc] for k in range(first, last)):
                        out[doc][family, int(first)] = None
            yield from (sorted(found, key=lambda f: (f[1], f[0])) for found in out)

    def _suspects(self, data: np.ndarray, cuts: np.ndarray) -> list[tuple[int, int]]:
        """Bytes from and to of the pieces that are probably some licence."""
        if len(cuts) < 2:
            return []
        keys, owner, found = _features(data, cuts)
        none = _probabilities(self.weights, keys, owner, len(cuts) - 1)[:, -1]
        some = np.flatnonzero((1 - none >= self.least) & (np.diff(found.first) > 0))
        return list(zip(cuts[some].tolist(), cuts[some + 1].tolist(), strict=True))

    def _family(self, piece: np.ndarray) -> str | None:
        """The likeliest family that a notice confirms."""
        keys, owner, _ = _features(piece, np.array([0, len(piece)]))
        chance = _probabilities(self.weights, keys, owner, 1)[0, :-1]
        text = piece.tobytes().decode(errors="replace")
        return next((FAMILIES[k] for k in np.argsort(-chance, kind="stable") if confirmed(text, FAMILIES[k])), None)


def _spelled(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def confirmed(paragraph: str, family: str) -> bool:
    """Whether the paragraph has most words of a notice of the family, in order.

    The words that name a variant must be the same in the notice and where it stands.
    """
    own = _spelled(paragraph)
    for notice in map(_spelled, NOTICES[family]):
        match = [m for m in SequenceMatcher(None, own, notice, autojunk=False).get_matching_blocks() if m.size]
        if sum(m.size for m in match) >= CONFIRMED * len(notice):
            stands = own[match[0].a : match[-1].a + match[-1].size]
            if _VARIANTS.intersection(stands) == _VARIANTS.intersection(notice):
                return True
    return False


def paragraphs(text: str) -> list[str]:
    """The lines of a text and its paragraphs of several lines."""
    several = [p for p in re.split(r"\n[\W_]*\n", text) if "\n" in p]
    return [p for p in text.split("\n") + several if p.strip()]


def fit(corpus_paragraphs: list[str], seed: int = 3, rounds: int = 150) -> LicenseModel:
    """Train on varied notices and on corpus paragraphs, a third of which calibrates."""
    rng = random.Random(seed)
    known = []
    for label, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            for opening in _OPENINGS:
                spelled = f"{opening} {notice} {rng.choice(_CLOSINGS)}".split()
                known.append((" ".join(w for w in spelled if rng.random() > 0.05), label))
    plain = [p for p in sorted(set(corpus_paragraphs)) if not any(confirmed(p, f) for f in FAMILIES)]
    rng.shuffle(plain)
    train = known + [(p, len(FAMILIES)) for p in plain[len(plain) // 3 :]]

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [t.encode() for t in texts]
        keys, owner, _ = _features(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        return keys, owner

    keys, owner = encode([t for t, _ in train])
    wanted = np.eye(len(FAMILIES) + 1)[[y for _, y in train]]
    # Both kinds of example weigh the same in total.
    share = np.where(wanted[:, -1] == 1, 1 / max(1, len(train) - len(known)), 1 / len(known))
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(train)), 1))
    weights = np.zeros((len(FAMILIES) + 1, FEATURES))
    for _ in range(rounds):
        wrong = (wanted - _probabilities(weights, keys, owner, len(train))) * (share * scale)[:, None]
        for k in range(len(weights)):
            weights[k] += 20 * np.bincount(keys, wrong[owner, k], FEATURES)
    held = plain[: len(plain) // 3]
    least = 0.5
    if held:
        chance = 1 - _probabilities(weights, *encode(held), len(held))[:, -1]
        least = max(least, float(np.quantile(chance, 1 - FALSE_FINDS)))
    return LicenseModel(weights, least)


def fit_on_sample(docs: DataFrame, most: int = 500) -> LicenseModel:
    """Fit with the paragraphs of at most ``most`` documents, chosen by hash of the doc_id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").where("text is not null").select("text").collect()
    return fit([p for r in rows for p in paragraphs(r.text)])


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id, licenses, paragraphs``: families found in each text and the line where each begins.

    Every paragraph of every text is read; a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.find(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[f for f, _ in x] for x in found], pa.list_(pa.string())),
                    pa.array([[k for _, k in x] for x in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "licenses", "paragraphs"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, licenses array<string>, paragraphs array<int>"
    )
