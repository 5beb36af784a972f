"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import jaccard_join, language, main_text, mixing, near_dedup, packing, secret_scan, toxicity, vectors, warc

from creatorlens.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, on two-word shingles."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have 85 % of their four-word shingles in common."""
    found = jaccard_join.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all documents takes from each document."""
    docs, parts = mixing.mix_sources(_table(spark, folder, "documents"), [3, 1, 2])
    taken = parts.groupBy("row").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest for comparison."""
    found = secret_scan.secret_spans(_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda kind: kind == F.lit(name))).cast("long").alias(f"n_{name}")
              for name in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.listed("spans", secret_scan.BASE_KINDS), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token windows of at most 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the highest integer inner product for every fiftieth vector."""
    return vectors.nearest_exact(_table(spark, folder, "embeddings"), every=50, k=5)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 rows with the highest inner product for every twentieth vector."""
    return vectors.nearest_along_curves(_table(spark, folder, "embeddings"), every=20, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back."""
    path = run_folder(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path, "2024-01-01T00:00:00Z")
    return warc.read_archive(spark, path, with_payload=False).where("kind <> 'gap'").select(
        F.col("id").cast("long").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.page_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of low quality and toxic, and which are toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labels = labels.select("doc_id", (F.lit(1) - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels, ["low_quality", "toxic"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents")

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))

    field = language.fit_languages(docs, ~held_out(F.col("doc_id")))
    return language.document_languages(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
