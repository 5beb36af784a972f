"""From raw documents to packed training windows.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run``
writes what a stage returns before the next one reads it, so a lost executor or a
restart costs at most one stage.

Documents need the columns doc_id, source and text; others are carried along under any
name.  An empty table passes every stage as an empty table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import mixing, near_dedup, packing, secret_scan, toxicity
from creatorlens.session import materialize


def _sized(docs: DataFrame) -> DataFrame:
    """Bring the character counts in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, fitted to the stored labels, does not call toxic.

    Null and empty texts are not toxic.  Repeated rows are judged alike."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", (F.lit(1) - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, labels, ["low_quality", "toxic"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Repeated rows are copies too.  Null and empty texts have no copies and all stay."""
    return near_dedup.keep_one_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked.

    Every row stays; null and empty texts stay as they are."""
    return _sized(secret_scan.remove_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights, in training order.

    A null source is a source of its own.  Repeated rows count as rows of their own, and
    null and empty texts, which have no words to train on, are left out."""
    return _sized(mixing.mixed_documents(docs, [3, 1, 2]))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows of at most 2048, with the ids of every piece.

    Each row is packed whole, also where the mix repeats a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
