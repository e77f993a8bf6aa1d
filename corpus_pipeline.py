"""From raw documents to clean token counts, stage by stage.

Each stage reads what the one before it kept.  The first four return documents
with all their columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm import bpe, decontamination, jobs, passages, simhash, toxicity
from incident_analytics.llm.batches import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    toxic = toxicity.scored(docs, model).filter(F.col("score") >= toxicity.THRESHOLD)
    return _without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id of each near-duplicate group."""
    return _without(docs, simhash.near_duplicates(docs).filter("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passages that an earlier document has too taken out."""
    return passages.remove_repeats(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark stands."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = decontamination.benchmark_hits(decontamination.positional_index(docs), benchmark)
    return decontamination.without_hits(docs, hits)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of each document, and the text they stand for."""
    return bpe.tokenized(docs, jobs.tokenizer_json())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    gone = rejected.select(F.col("doc_id").alias("__doc_id")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__doc_id"), "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
