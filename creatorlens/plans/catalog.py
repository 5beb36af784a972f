"""Seed-catalog and serving-catalog jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import catalog
from creatorlens.plans.features import stored_creators
from creatorlens.session import materialize, run_folder
from creatorlens.sources import seeds, sinks
from creatorlens.sources.tables import read_table


def seed_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed seed catalog from the stored seed rows (not written)."""
    return seeds.seed_catalog(read_table(spark, root, "seed_rows"))


def seed_catalog_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed seed catalog, write it and return the written table."""
    path = out_dir or run_folder(spark, "seed_catalog")
    sinks.write_parquet(seed_table(spark, root), path)
    return spark.read.parquet(path)


def seed_folder_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed seed catalog from a folder of per-topic seed CSV files,
    write it and return the written table.  Skipped files are reported, each with its
    reason, in ``skipped_files`` beside the catalog."""
    out = out_dir or run_folder(spark, "seed_folder_catalog")
    rows = materialize(seeds.read_seed_files(spark, folder), "seed_files")
    sinks.write_parquet(rows.where("skipped is not null").select("path", "skipped"), os.path.join(out, "skipped_files"))
    kept = rows.where("skipped is null and channelid is not null").drop("skipped")
    catalog = seeds.seed_catalog(kept, ("source_file", "path", "line_no")).drop("path")
    return spark.read.parquet(sinks.write_parquet(catalog, os.path.join(out, "catalog")))


def seed_summary(spark: SparkSession, root: str) -> DataFrame:
    return seeds.seed_summary(seed_table(spark, root))


def ids_by_niche(spark: SparkSession, root: str, niche: str | None = "Finance") -> DataFrame:
    return seeds.ids_by_niche(seed_table(spark, root), niche)


def subscriber_range(spark: SparkSession, root: str, min_subs: int = 10_000, max_subs: int = 1_000_000) -> DataFrame:
    return seeds.subscriber_range(seed_table(spark, root), min_subs, max_subs)


def micro_creators(spark: SparkSession, root: str) -> DataFrame:
    return seeds.micro_creators(seed_table(spark, root))


def serving_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.serving_catalog(stored_creators(spark, root))


def catalog_kpis(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_kpis(catalog.serving_catalog(stored_creators(spark, root)))


def catalog_facets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_facets(catalog.serving_catalog(stored_creators(spark, root)))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.feature_summary(stored_creators(spark, root))


def insight_flags(spark: SparkSession, root: str) -> DataFrame:
    return catalog.insight_flags(stored_creators(spark, root))
