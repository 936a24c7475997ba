"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, least_letters=5, least_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    form, near = {}, {}
    for w, n in words.items():
        found = [x for x in words if abs(len(x) - len(w)) < 2 and one_edit(w, x)]
        near[w] = len(found)
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best is not None and words[best] >= 2 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, n, near[w], form[w], words.get(form[w]), root))
    return sorted(out)


def _run(df, **kwargs):
    got = spelling.group_variants(df, **kwargs).select("word", "n", "n_near", "form", "form_n", "root")
    return sorted(tuple(r) for r in got.collect())


def _made_up(rng, n, letters):
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))): rng.randint(1, 400) for _ in range(n)}
    for w in list(words)[: n // 2]:  # doubled, dropped and changed letters
        i = rng.randrange(len(w))
        words[w[:i] + w[i] + w[i:]] = rng.randint(1, 90)
        words[w[:i] + w[i + 1 :]] = rng.randint(1, 90)
        words[w[:i] + "é" + w[i + 1 :]] = rng.randint(1, 90)
    return words


@pytest.mark.parametrize("letters", ["ab", "abcdefghij"])
def test_near_words_equal_brute_force(spark, monkeypatch, letters):
    words = _made_up(random.Random(5), 250, letters)
    words |= {"x" * 5000: 9, "x" * 5001: 30, "x" * 4999 + "y": 4}
    df = spark.createDataFrame(list(words.items()), "word string, n bigint")
    want = brute_force(words)
    assert any(r[3] != r[5] for r in want if r[3])  # some chains have several steps
    assert _run(df) == want
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # parts cut into tiles
    assert _run(df) == want


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRASSE naïve\nNAÏVE x×y 日本go"), (2, None), (3, "")], "n int, text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        "straße": 1, "strasse": 1, "naïve": 1, "naÏve": 1, "x×y": 1, "go": 1,
    }


def test_nulls_repeats_and_empty_tables(spark):
    rows = [("apple", 2, 1), ("apple", 5, 1), ("aple", 9, 1), ("appel", 3, 1), ("applé", 3, 1), (None, 9, 1), ("grape", None, 1)]
    df = spark.createDataFrame(rows, "word string, n bigint, root int")
    assert _run(df) == [("appel", 3, 0, None, None, "appel"), ("apple", 7, 1, None, None, "apple"), ("applé", 3, 1, "apple", 7, "apple")]
    assert _run(df.limit(0)) == []


def test_real_texts(spark, odd):
    counts = spelling.count_words(spark.read.parquet(f"{odd}/documents.parquet"))
    texts = [r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    assert {r.word: r.n for r in counts.collect()} == want
    assert _run(counts, least_count=20) == brute_force(want, least_count=20)
