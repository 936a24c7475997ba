"""Corpus operators on small made-up rows, against brute force, round trips or known answers."""

import glob
import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import archive, fingerprints, licenses, mixing, phraseindex, setjoin, tokencount, toxicity, urlfilter

BASE = " ".join(f"word{i}" for i in range(60))
PASSAGE = " ".join(f"Shared sentence {i} goes on, and on again." for i in range(12))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("word30 ", "other ")), (4, "a b"), (5, "A B"), (6, ""), (7, None),
    (8, " \n\t"), (9, "alone in the world with nothing shared at all"), (10, "x" * 50_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    # A column that clashes with a name used inside the operators.
    return spark.createDataFrame([(i, t, "mine") for i, t in TEXTS], "doc_id bigint, text string, node string")


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_near_duplicates(spark, docs):
    got = _by_id(setjoin.near_duplicate_components(docs))
    assert {i: c for i, (_, c) in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert got[1][0] == 56 and got[4][0] == 1 and got[7][0] == 0
    assert setjoin.near_duplicate_components(docs.limit(0)).count() == 0


def test_near_duplicates_among_many_variants(spark):
    # Made-up variants of one template, most of them just too different to link.
    rng = random.Random(7)
    texts = [[f"w{k}" for k in range(200)] for _ in range(300)]
    for i, text in enumerate(texts):
        for k in rng.sample(range(200), rng.randint(4, 8)):
            text[k] = f"x{i}"
    sets = [{tuple(t[k : k + 5]) for k in range(196)} for t in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = _by_id(setjoin.near_duplicate_components(df))
    assert [got[i][1] for i in range(len(texts))] == group


def test_phrases(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"WORD{i}" for i in range(5, 17))), (2, "a, b"), (3, None), (4, "b a")], "item_id int, text string")
    got = _by_id(phraseindex.contamination(docs, items))
    assert got[1] == (60, 12, ["1"]) and got[4] == (2, 2, ["2"]) and got[9] == (9, 0, []) and got[7] == (0, 0, [])
    near = phraseindex.find_phrases(phraseindex.build_index(docs), items, within=1)
    assert {(r.doc_id, r.item_id) for r in near.collect()} >= {(4, "2"), (4, "4"), (5, "4")}


def test_proximity_stays_in_the_document(spark):
    texts = spark.createDataFrame([(1, "b"), (2, "a b")], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    found = phraseindex.find_phrases(phraseindex.build_index(texts), items, within=2).collect()
    assert [tuple(r) for r in found] == [(2, "1", 0, 1)]


def test_token_counts_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    long = dict(TEXTS)[10]
    (table,) = tokencount.counter(path).tables([long])
    assert len(table) == len(long) + 1 and all(table[n] == len(model.encode(long[:n])) for n in [*range(0, len(long), 7919), len(long)])
    short, docs = [r for r in TEXTS if r[0] != 10], docs.where("doc_id <> 10")
    got = _by_id(tokencount.count_tokens(docs, path, budget=5))
    every = {i: [len(model.encode((t or "")[:n])) for n in range(len(t or "") + 1)] for i, t in short}
    assert got == {
        i: (len((t or "").encode()), every[i][-1], max(n for n, tokens in enumerate(every[i]) if tokens <= 5)) for i, t in short
    }
    stored = tokencount.prefix_tables(docs, path)
    assert _by_id(stored) == {i: (counts,) for i, counts in every.items()}
    asked = stored.select("doc_id", tokencount.tokens_at(F.lit(7)).alias("tokens"))
    assert _by_id(asked) == {i: (counts[min(7, len(counts) - 1)],) for i, counts in every.items()}
    cut = _by_id(tokencount.truncate(docs, path, 5))
    assert cut == {i: ((t or "")[: got[i][2]], every[i][got[i][2]]) for i, t in short}


# Invented fragments: parts of words, spaces, characters without a piece, and marks of special tokens.
FRAGMENTS = ["a", "the", "ing", "e", "aaaa", " ", "  ", "▁", "\n", "\t", "\0", "é", "e\u0301", "ﬁ", "日本", "の", "😀", "01", "----", "<s>", "</s>", "<0x0A>"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12))
@settings(max_examples=300, deadline=None)
def test_prefix_counts_of_random_texts(parts):
    count = tokencount.counter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "".join(parts)
    want = [len(count._model.encode(text[:n])) for n in range(len(text) + 1)]
    assert [t.tolist() for t in count.tables([text, "", text])] == [want, [0], want]


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/", big), (2, None, big), (3, "http://b/\r\nX: y", "small"), (4, "", "small"), (5, "http://c/", None)]
    archive.write(archive.build(spark.createDataFrame(pages, "page_id bigint, url string, html string")), str(tmp_path / "a"))
    stored = archive.read(spark, str(tmp_path / "a"))
    got = _by_id(archive.inventory(stored))
    for i, _, html in pages:
        assert got[i][:2] == (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    assert {i: g[2:] for i, g in got.items()} == {1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    records = {i: bytes(r) for i, (r,) in _by_id(archive.warc_records(stored)).items()}
    assert stored.payloads.count() == 3 and big.encode() in records[2] and big.encode() not in records[1]
    for record in records.values():
        head, _, rest = record.partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) + 4


def test_mix_reaches_targets(spark):
    rows = [(i, ("a", "b", None)[i % 3], i % 17, None) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, quality double")
    got = mixing.mix(df, [5, 2, 1]).collect()
    assert sorted(got) == sorted(mixing.mix(df.repartition(5), [5, 2, 1]).collect()) and len(got) == 900
    source, taken = {r[0]: r[1] for r in rows}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken.setdefault((source[r.doc_id], r.target), []).append(r.taken)
    assert len(taken) == 3 and all(abs(sum(t) - target) <= 9 for (_, target), t in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r[2] for r in rows))


def test_url_rules_and_templates(spark):
    rules = [urlfilter.Rule("allow", "org/"), urlfilter.Rule("block", "x.org/bad/")]
    urls = ["http://X.org/bad/1", "https://a.x.org/good?x#y", "http://xorg/bad/1", "nothing", None, "http://x.org"]
    urls += [f"http://x.org/bad/{i}" for i in range(30)] + ["http://z.net/bad/7", "http://z.net/bad/8"]
    got = _by_id(urlfilter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules))
    assert got[0] == ("x.org", "/bad/1", "x.org/bad/", "block") and got[1] == ("a.x.org", "/good", "org/", "allow")
    assert got[2][:3] == ("xorg", "/bad/1", None) and got[3] == got[4] == ("", "", None, "allow") and got[5][2] is None
    assert got[36][3] == "block"  # learned from the same template on another host


def test_url_templates_keep_deep_and_rare_sections(spark):
    # Made-up hosts: a deep section that rules block on five of them, and a host with 80 equal sections.
    deep = [f"http://h{i}.bad.net/a/b/c/d/bad/{i}{k}" for i in range(5) for k in range(4)]
    good = [f"http://h{i}.good.net/a/b/c/d/fine/{i}{k}" for i in range(5) for k in range(4)]
    sections = [f"http://wide.com/s{i}/{k}" for i in range(80) for k in range(3)]
    known = [f"http://h{i}.bad.net/s7/{k}x" for i in range(5) for k in range(4)]
    asked = ["http://new.com/a/b/c/d/bad/1", "http://new.com/a/b/c/d/fine/1", "http://new.com/s7/long/way/down", "http://new.com/" + "x/" * 3000]
    rules = [urlfilter.Rule("block", "bad.net/"), urlfilter.Rule("allow", "good.net/")]
    urls = deep + good + sections + known + asked
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("address", F.lit(1))
    got = {urls[i]: r[-1] for i, r in _by_id(urlfilter.judge(df, rules)).items()}
    assert [got[u] for u in asked] == ["block", "allow", "block", "allow"]
    assert {u for u in sections if got[u] == "block"} == {u for u in sections if "/s7/" in u}
    assert urlfilter.judge(df.limit(0), rules).count() == 0


def test_fingerprints(spark, docs):
    got = _by_id(fingerprints.edit_trial(docs))
    ordered = sorted(((i, t or "") for i, t in TEXTS), reverse=True)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1][2] == got[2][2] and got[2][5] == 1.0 and got[9][4] > 0.5 > got[9][5]
    links = fingerprints.near_copies(fingerprints.fingerprints(docs)).collect()
    assert (2, 1, 1.0) in [tuple(r) for r in links]


def test_toxicity_on_held_out_texts():
    # Made-up insults and filler.
    import pyarrow as pa

    rng = random.Random(4)
    filler = ["".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(400)]
    make = lambda bad: " ".join(rng.choices(filler, k=60) + rng.choices(["blorgface", "snurkhead", "grizzwit"], k=4 * bad))
    model = toxicity.fit([make(i % 2) for i in range(400)], [i % 2 for i in range(400)])
    (scores,) = model.scores([pa.array([make(i % 2) for i in range(100)] + ["", None])])
    assert sum((s >= 0.7) == i % 2 for i, s in enumerate(scores[:100])) >= 97 and max(scores[100:]) < 0.5


def test_toxicity_is_fitted_away_from_the_driver(spark, monkeypatch):
    # Made-up insults and filler.
    texts = [f"word{i % 7} and word{i % 5}" + " blorgface snurkhead" * (i % 2) + f" end{i}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id bigint, toxic int")
    want = toxicity.fit(texts, [i % 2 for i in range(90)])
    monkeypatch.setattr(toxicity, "fit", None)
    assert toxicity.fit_on_sample(docs, labels) == want


def test_licenses():
    import pyarrow as pa

    model = licenses.fit([f"Plain paragraph {i} about work and text under review" for i in range(300)])
    texts = ["Intro\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "a licensed driver under the bridge", "", None]
    assert list(model.find(pa.array(texts))) == [[("MIT", 1)], [("CC-BY-NC-4.0", 0)], [], [], []]


def test_licenses_of_wrapped_notices_and_variants():
    import pyarrow as pa

    # Notices as they stand in file headers, wrapped at made-up widths.
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file..."
    known = [
        (gpl.format("", 3), "GPL-3.0"), (gpl.format("", 2), "GPL-2.0"), (gpl.format("Lesser ", 3), "LGPL-3.0"),
        (gpl.format("Lesser ", "2.1"), "LGPL-2.1"), (gpl.format("Affero ", 3), "AGPL-3.0"), (bsd, "BSD-3-Clause"), (mpl, "MPL-2.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under the GNU Lesser General Public License version 3", "LGPL-3.0"),
    ]
    model = licenses.fit([f"Plain paragraph {i} about work and text under review" for i in range(300)])
    got = list(model.find(pa.array([f"#!/bin/sh\n#\n{t}\n\nprint 1" for t, _ in known])))
    assert got == [[(family, 2)] for _, family in known]
    assert list(model.find(pa.array(["Licensed under CC BY-NC-ND 4.0", "\n\n"]))) == [[], []]
