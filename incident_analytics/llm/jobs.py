"""Corpus jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and returns
one row per document, page or neighbour.  Texts and id lists stay with the
operators; the jobs return counts, ids and digests of them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontamination, language, licenses, main_text, neighbours, passages, simhash, toxicity, warc

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_text.extracted(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained on four folds of five."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs, _fold(5) != 0)
    return language.predicted(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    tokens = bpe.tokenized(_table(spark, tables_dir, "documents"), tokenizer_json(tokenizer_path))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents of two folds of three."""
    return toxicity.train(docs, _table(spark, tables_dir, "labels"), _fold(3) != 1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the character spans of its toxic words."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.scored(docs, toxicity_model(spark, docs, tables_dir)).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "span_starts",
        "span_ends",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    index = decontamination.positional_index(_table(spark, tables_dir, "documents"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_hits(index, _table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with their groups and spans."""
    return passages.documents_with_repeats(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from the WARC archives written of them."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"))
    return warc.read_archives(archives, keep_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
