"""Group spelling variants: words that differ by one letter, under the commonest form.

Every word of the vocabulary is compared with all others by a bit-sliced position index: for
each position and letter, one bit per word tells whether the word has that letter there. One
operation on 64-bit numbers thus tests 64 words. Reading a word letter by letter, the search
keeps the set of words that agree so far and, at the same time, the sets that agree but for one
letter: replaced, or, read one position further or less far, inserted or deleted.

One edit leaves the first or the last half of a word as it is. So the vocabulary is dealt by
length and first half, and again by length and last half, and each part has an index of its own.
The parts grow slowly with the vocabulary, and a part with very many words is cut into tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import tiles

LETTERS = "[A-Za-zÀ-ÿ]+"
PART_WORDS = 4096  # words of a part, about
BLOCK_WORDS = 8192  # words of a block of a part that must be cut
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOUND = "word string, n_near bigint, near_n bigint, near string"


def count_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``word, n``: how often each run of letters occurs in ``text``, A-Z as a-z.

    A null text has no words.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(pattern), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


class _Index:
    """Bit sets over words of one length, in ascending order of preference."""

    def __init__(self, codes: np.ndarray):
        self.size, self.length = codes.shape
        self.codes = codes
        self.slices: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters``, the set of words with that letter at ``position``."""
        if position not in self.slices:
            for old in [p for p in self.slices if p < position - 3]:
                del self.slices[old]
            known = np.unique(self.codes[:, position])
            bits = np.zeros((len(known) + 1, -(-self.size // 64) * 64), dtype=bool)
            bits[:-1, : self.size] = self.codes[:, position] == known[:, None]
            self.slices[position] = known, np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        known, sets = self.slices[position]
        at = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return sets[np.where(known[at] == letters, at, len(known))]


def _near(asked: np.ndarray, index: _Index, half: int, first_half: bool) -> np.ndarray:
    """For each word of ``asked``, the set of indexed words one edit away.

    With ``first_half``, only words with the same first ``half`` letters are found, and without
    it only words with other ones, so that no pair is found in both parts that it belongs to.
    """
    length = asked.shape[1]
    shift = index.length - length  # 1: the indexed word has a letter more, -1: a letter less
    exact = np.full((len(asked), -(-index.size // 64)), np.uint64(0xFFFFFFFFFFFFFFFF))
    one_edit = np.zeros_like(exact)
    for i in range(length):
        if i == half:
            same_half = exact
        may_edit = (i >= half) == first_half
        if shift == 1:
            one_edit = (one_edit | exact if may_edit else one_edit) & index.having(i + 1, asked[:, i])
        else:
            if i + shift >= 0:
                one_edit = one_edit & index.having(i + shift, asked[:, i])
            if may_edit:
                one_edit = one_edit | exact
        if i < index.length:
            exact = exact & index.having(i, asked[:, i])
    if shift == 1 and first_half:
        one_edit = one_edit | exact
    if shift == 0:
        return one_edit & ~exact
    return one_edit if first_half else one_edit & ~same_half


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return words.view("<u4").reshape(len(words), -1)


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Near words of the words of one tile: their number, and the commonest of them."""
    length, first_half = key[0].as_py(), key[1].as_py()
    word, n, block = np.array(rows["word"].to_pylist(), dtype="U"), rows["n"].to_numpy(), rows["block"].to_numpy()
    size = np.char.str_len(word)
    order = np.lexsort((word, -n))
    word, n, block, size = word[order], n[order], block[order], size[order]
    blocks = np.unique(block).tolist()
    sides = [(blocks[0], blocks[0])] if len(blocks) == 1 else [(blocks[0], blocks[1]), (blocks[1], blocks[0])]
    out = []
    for asked_block, index_block in sides:
        for asked_size, index_size in ((length, length), (length, length + 1), (length + 1, length)):
            asked = np.flatnonzero((block == asked_block) & (size == asked_size))
            known = np.flatnonzero((block == index_block) & (size == index_size))
            if not len(asked) or not len(known):
                continue
            letters = _letters(word[asked].astype(f"<U{asked_size}"))
            found = _near(letters, _Index(_letters(word[known].astype(f"<U{index_size}"))), length // 2, first_half)
            found[:, -1] &= np.uint64((1 << ((len(known) - 1) % 64 + 1)) - 1)
            count = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            has = np.flatnonzero(count)
            column = (found[has] != 0).argmax(axis=1)
            bits = found[has, column]
            best = known[64 * column + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))]
            out.append(pa.table({
                "word": word[asked[has]].tolist(), "n_near": count[has], "near_n": n[best], "near": word[best].tolist(),
            }, _SCHEMA))
    return pa.concat_tables(out) if out else _SCHEMA.empty_table()


_SCHEMA = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near`` for all words with near words.

    Takes distinct ``word`` of two letters or more, and ``n``. ``near`` is the near word with the
    largest ``n``, the smallest in code-point order of equal ones.
    """
    length = F.length("word")
    # Pairs of words of lengths a <= b meet in the parts of length a.
    parts = vocabulary.where(length >= 2).select("word", "n", F.explode(F.array(length, length - 1)).alias("length"))
    parts = parts.where("length >= 2").withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.expr("if(first_half, left(word, length div 2), right(word, length div 2))")
    n_parts = vocabulary.count() // (8 * PART_WORDS) + 1
    parts = parts.withColumn("part", F.pmod(F.xxhash64(half), F.lit(n_parts)))
    dealt = tiles.deal(parts, ["length", "first_half", "part"], F.xxhash64("word"), BLOCK_WORDS)
    found = dealt.groupBy("length", "first_half", "part", "tile_a", "tile_b").applyInArrow(_compare, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.near").alias("near")
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: the word at the end of each chain of forms.

    Every pass doubles the length of the chains that are followed. Each form is at least twice
    as common as the word before it, so chains are short and have an end.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("to")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("to"), F.col("to").alias("next"))
        moved = steps.join(ahead, "to", "left").select("word", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        steps = moved.select("word", "to")
        if moved.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("to", "word")).drop("to")


def group_variants(vocabulary: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The commoner form of each word: ``word, n, n_near, form, form_n, root``.

    Takes ``word, n``, of which rows with null are left out and repeated words are added up.
    Words need ``least_letters`` (two at least) and ``least_count`` occurrences. Two words are
    near if they differ by exactly one inserted, deleted or replaced letter; ``n_near`` counts
    them. ``form`` is the commonest near word, if it is at least ``times`` as common (two at
    least), and ``root`` the last of the chain of forms, or the word itself.
    """
    if least_letters < 2 or times < 2:
        raise ValueError("least_letters and times must be at least 2")
    known = vocabulary.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    known = known.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    near = known.join(near_words(known), "word", "left")
    common = F.col("near_n") >= times * F.col("n")
    forms = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"),
    )
    return _with_roots(forms.checkpoint())
