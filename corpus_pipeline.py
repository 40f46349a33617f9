"""From raw documents to token ids in five stages.

Each stage works on the documents that the one before it kept. :func:`run` writes every stage's result
to the shared checkpoint folder and reads it back, so a lost executor repeats one stage at most. Rows
whose ``doc_id`` is null pass every filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import phrase_index, piece_tokens, secrets, simhash, toxicity
from salesmart.llm.labelled import fold
from salesmart.llm.scratch import Scratch
from salesmart.operators.joins import bounded_broadcast


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids. The ids are stored first: few of them go to all tasks, so that no
    text has to move; many are joined by a shuffle."""
    ids = Scratch(docs.sparkSession, "rejected").save(rejected.select("doc_id"), "ids")
    return docs.join(bounded_broadcast(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    rejected = toxicity.score(docs, toxicity.fit(docs, labels)).where(F.col("score") >= 0.7)
    return _without(docs, rejected)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id"))
    return _without(docs, copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.invented_findings(spark)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return piece_tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids of those that remain."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir), name)
    return docs
