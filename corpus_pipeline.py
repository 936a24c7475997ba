"""Clean a document corpus and mix it for training, in five stages.

``run`` applies the stages to ``documents.parquet`` of a source folder. Each stage is
written to the shared checkpoint folder and read again, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import linededup, mixing, phraseindex, setjoin, toxicity
from quarry.llm.queries import TOXIC_SCORE, sized_documents
from quarry.sources.tables import read_table
from quarry.workspace import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not find toxic.

    Null and empty texts stay, and so does a column named ``score``. Equal texts have equal
    scores, so repeated rows stay or go together.
    """
    labels = read_table(spark, source_dir, "labels")
    model = toxicity.fit_on_sample(read_table(spark, source_dir, "documents"), labels)
    # The classifier's own column is called score; one that the documents have is set aside meanwhile.
    scored = toxicity.with_score(docs.withColumnRenamed("score", "score of the documents"), model)
    kept = scored.where(F.col("score") < TOXIC_SCORE).drop("score")
    return kept.withColumnRenamed("score of the documents", "score").select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` shrinks with the text.

    Null texts and rows without a doc_id stay as they are. Of equal passages, the one in the
    document with the smallest doc_id stays. A column named ``removed_chars`` is kept.
    """
    counted = docs.withColumnRenamed("removed_chars", "removed_chars of the documents")
    cleaned = linededup.remove_repeated(counted)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", (F.col("n_chars") - F.col("removed_chars")).cast(kind))
    cleaned = cleaned.drop("removed_chars").withColumnRenamed("removed_chars of the documents", "removed_chars")
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates.

    Texts without words are nobody's duplicates, and rows without a doc_id stay. Rows that share
    the smallest doc_id of a group all stay.
    """
    groups = setjoin.near_duplicate_components(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not repeat ten consecutive words of a benchmark item.

    Texts without words stay. Rows that share a doc_id go together.
    """
    found = phraseindex.contamination(docs, read_table(spark, source_dir, "benchmark"))
    leaks = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be repeated.

    ``copies`` replaces a column of that name. Texts without words and rows without a doc_id are
    not taken. A null source is a source of its own.
    """
    sized = sized_documents(docs, read_table(spark, source_dir, "labels")).checkpoint()
    taken = mixing.mix(sized, weights=[5, 2, 1]).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    kept = docs.drop("copies")
    return kept.join(copies, "doc_id").select(*kept.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the mix."""
    folder = f"{shared_dir(spark)}/quarry/corpus-{uuid.uuid4().hex[:16]}"
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
