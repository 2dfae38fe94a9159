"""Prepare documents for training: each stage works on what the one before it kept.

Toxic documents go, one document of each group of near copies stays,
documents with benchmark questions go, personal data is replaced, and the
texts are turned into token ids.  Every stage's result is written as Parquet
and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm import contamination, jaccard, pieces, surrogates, toxicity
from vaxtrail.llm.text import free_name, read_table, without
from vaxtrail.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, learned from the labels of these documents."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity_score")
    return toxicity.append_score(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return without(docs, "doc_id", jaccard.near_copies(docs).where("component_id <> doc_id"))


def drop_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    return without(docs, "doc_id", contamination.find_questions(docs, read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and, where they have ``n_chars``, their new length."""
    entities = free_name(docs, "entities")
    replaced = surrogates.pseudonymise(docs, surrogates.EXAMPLE_KEY, entities=entities).drop(entities)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and decoded text of every document."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark questions", drop_questions),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last stage's."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
