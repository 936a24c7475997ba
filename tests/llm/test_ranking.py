"""Ranked search against a plain computation over all documents."""

import math
import random
import re
from collections import Counter

from quarry.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    bags = {i: Counter(_terms(t)) for i, t in docs}
    sizes = {i: sum(b.values()) for i, b in bags.items()}
    n, total = sum(1 for s in sizes.values() if s), sum(sizes.values())
    df = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 75 + 25 * sizes[i] * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in _terms(text) if bag[t]
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _made_up(rng, n):
    words = [f"w{i}" for i in range(300)] + ["Ärger", "naïve", "ÉCOLE", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40, 400]))) for _ in range(n)]


def test_best_documents_equal_brute_force(spark):
    rng = random.Random(3)
    docs = list(enumerate(_made_up(rng, 600)))
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, "W1,w2;W3\tw1"), (2002, "z " * 70_000)]
    items = [(f"q{i}", t) for i, t in enumerate(_made_up(rng, 25))] + [("odd", "W1 w1 w250 unknown"), ("none", None), ("z", "Z z")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = ranking.rank_documents(df, spark.createDataFrame(items, "item_id string, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, items, 7)


def test_nulls_repeats_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, "apple pie", 1), (2, "apple", 2), (None, "apple", 3), (3, None, 4), (4, "", 5), (5, "plum", 6)],
        "doc_id bigint, text string, score int",
    )
    items = spark.createDataFrame([(1, "apple", 0), (1, "apple", 0), (None, "apple", 0), (2, "", 0)], "item_id int, text string, rank int")
    got = [(r.item_id, r["rank"], r.doc_id) for r in ranking.rank_documents(docs, items).orderBy("rank").collect()]
    assert got == [(1, 1, 2), (1, 2, 1)]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_real_tables(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted(tuple(r) for r in ranking.rank_documents(docs, items).collect())
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 20)
    assert got == want
