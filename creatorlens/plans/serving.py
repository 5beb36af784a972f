"""Campaign and catalog-serving jobs scored with the stored ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import catalog, recommend
from creatorlens.plans.features import stored_creators
from creatorlens.plans.models import scored_creators
from creatorlens.session import materialize, run_folder
from creatorlens.sources import sinks
from creatorlens.sources.tables import read_table


def scored_pool(spark: SparkSession, root: str, creators: DataFrame, campaigns: DataFrame, full: DataFrame | None = None) -> DataFrame:
    """The serving creators that some campaign may take, each scored once, with the
    columns that campaigns filter and report."""
    matched = recommend.matching_creators(catalog.serving_creators(creators), campaigns)
    # Scoring codes categories, so what campaigns need rides along under other names.
    own = {f"own_{c}": F.col(c) for c in recommend.POOL_COLUMNS}
    scores = scored_creators(spark, root, matched.withColumns(own), keep=["channel_id", *own], full=full)
    return scores.select("channel_id", *(F.col(f"own_{c}").alias(c) for c in recommend.POOL_COLUMNS),
                         "match_score", "predicted_roi_band")


def write_campaigns(pool: DataFrame, campaigns: DataFrame, path: str) -> DataFrame:
    """Write recommendations and summary of every campaign below ``path``; returns the
    written recommendations."""
    pairs = recommend.campaign_pairs(materialize(pool, "scored_pool"), campaigns)
    sinks.write_parquet(recommend.recommendations(pairs, campaigns), f"{path}/recommendations")
    sinks.write_parquet(recommend.campaign_summary(pairs, campaigns), f"{path}/summary")
    return pool.sparkSession.read.parquet(f"{path}/recommendations")


def campaign_recommendation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top creators per campaign by match score; writes the recommendations
    and the per-campaign summary, and returns the written recommendations."""
    campaigns = read_table(spark, root, "campaigns")
    pool = scored_pool(spark, root, stored_creators(spark, root), campaigns)
    return write_campaigns(pool, campaigns, out_dir or run_folder(spark, "campaigns"))


def campaign_recommendation_table(spark: SparkSession, root: str) -> DataFrame:
    """The recommendations as a plan, without writing."""
    campaigns = read_table(spark, root, "campaigns")
    pool = scored_pool(spark, root, stored_creators(spark, root), campaigns)
    return recommend.recommendations(recommend.campaign_pairs(pool, campaigns), campaigns)


def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    campaigns = read_table(spark, root, "campaigns")
    pool = scored_pool(spark, root, stored_creators(spark, root), campaigns)
    return recommend.campaign_summary(recommend.campaign_pairs(pool, campaigns), campaigns)


def niche_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    # The niche text rides along under its own name: scoring codes categories.
    creators = stored_creators(spark, root)
    serving = catalog.serving_creators(creators).withColumn("niche_text", F.col("niche"))
    scored = scored_creators(spark, root, serving, keep=["channel_id", "niche_text"])
    return recommend.niche_leaderboard(scored.withColumnRenamed("niche_text", "niche"))


def creator_comparison(spark: SparkSession, root: str) -> DataFrame:
    creators = stored_creators(spark, root)
    shortlists = read_table(spark, root, "shortlists")
    named = creators.join(recommend.bounded_broadcast(shortlists.select("title").distinct()), "title", "left_semi")
    scores = scored_creators(spark, root, named)
    return recommend.compare_shortlists(shortlists, creators, scores)


def creator_profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    creators = stored_creators(spark, root)
    titles = read_table(spark, root, "shortlists").select("title")
    named = creators.join(recommend.bounded_broadcast(titles.distinct()), "title", "left_semi")
    scores = scored_creators(spark, root, named)
    return recommend.creator_profiles(titles, creators, scores)


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Creator rows with the rule match label and the model's predictions in
    their own columns (the stored rule ROI band is dropped)."""
    full = stored_creators(spark, root)
    creators = full.drop("roi_band")
    return scored_creators(spark, root, creators, keep=["channel_id", "match_quality"]).select(
        "channel_id", "match_quality", "match_score", "predicted_roi_band"
    )


def creator_report(spark: SparkSession, root: str) -> DataFrame:
    creators = stored_creators(spark, root)
    return recommend.creator_report(creators, scored_creators(spark, root, creators))
