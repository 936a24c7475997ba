"""The operators of this package applied to the tables of a source folder.

Each function takes ``(spark, source_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    archive,
    fingerprints,
    licenses,
    mixing,
    neighbours,
    phraseindex,
    ranking,
    setjoin,
    tokencount,
    toxicity,
    urlfilter,
)
from quarry.sources.tables import read_table
from quarry.workspace import shared_dir

CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.7


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    found = phraseindex.contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, whether it overflows a 4096-token context, and how many of
    its characters fit one."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = tokencount.count_tokens(read_table(spark, source_dir, "documents"), model, CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fitting_chars")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters."""
    return setjoin.near_duplicate_components(read_table(spark, source_dir, "documents"))


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page with its payload stored once, then read the archive back."""
    folder = f"{shared_dir(spark)}/quarry/archive-{uuid.uuid4().hex[:16]}"
    archive.write(archive.build(read_table(spark, source_dir, "pages")), folder)
    return archive.inventory(archive.read(spark, folder))


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words, and ``quality``: labelled good counts double."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("_good"))
    return docs.select("doc_id", "source", size.alias("size")).join(good, "doc_id", "left").select(
        "doc_id", "source", "size", F.when(F.col("_good") == 1, 2.0).otherwise(1.0).alias("quality")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2, 1 in turn, in 150% of their words."""
    sized = sized_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return mixing.mix(sized.checkpoint(), weights=[5, 2, 1])


PAGE_RULES = [
    urlfilter.Rule("allow", "org/"),
    urlfilter.Rule("block", "example.org/es/"),
    urlfilter.Rule("block", "example.org/en/1"),
    urlfilter.Rule("allow", "com/fr/"),
    urlfilter.Rule("block", "com/de/"),
]


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its host, or by similar paths."""
    return urlfilter.judge(read_table(spark, source_dir, "pages"), PAGE_RULES)


def text_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.edit_trial(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels.

    The third with ``crc32(doc_id) mod 3 = 1`` is held out.
    """
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_on_sample(docs, labels.where(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence families that each document states, and the lines that state them."""
    docs = read_table(spark, source_dir, "documents")
    return licenses.scan(docs, licenses.fit_on_sample(docs))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return ranking.rank_documents(docs, items, k=20)


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embedding vectors of one label with a cosine of 0.98 or more."""
    return neighbours.near_vectors(read_table(spark, source_dir, "embeddings"), cosine=0.98)
