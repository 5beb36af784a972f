"""The whole job for a newly collected market: seed files and landed responses in,
ranked creators per campaign out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.collection import collected_tables
from creatorlens.operators.features import creator_features
from creatorlens.plans.catalog import seed_folder_catalog
from creatorlens.plans.serving import scored_pool, write_campaigns
from creatorlens.session import run_folder
from creatorlens.sources import sinks
from creatorlens.sources.tables import read_table


def market_campaigns(spark: SparkSession, root: str, seed_folder: str, out_dir: str | None = None) -> DataFrame:
    """Rank the creators of a new market for every campaign.

    The creators are the channels of the seed files in ``seed_folder`` that landed
    responses in ``root`` know; stored channel and video tables play no part.  Written
    below ``out_dir``: the seed catalog, the collected channels and videos, the seeds not
    found, the creator features with both labels, and recommendations and summary of
    every campaign.  Returns the written recommendations."""
    path = out_dir or run_folder(spark, "market")
    catalog = seed_folder_catalog(spark, seed_folder, f"{path}/seeds")
    channels, videos, _ = collected_tables(catalog, read_table(spark, root, "channel_payloads"), read_table(spark, root, "video_payloads"))
    channels = spark.read.parquet(sinks.write_parquet(channels, f"{path}/channels"))
    sinks.write_parquet(catalog.join(channels, "channel_id", "left_anti"), f"{path}/not_found")

    # Of a video that several responses list, the last response counts.
    others = [c for c in videos.columns if c != "video_id"]
    last = videos.groupBy("video_id").agg(F.max_by(F.struct(*others), F.struct("collected_at", "fetch_id")).alias("row"))
    videos = spark.read.parquet(sinks.write_parquet(last.select("video_id", "row.*"), f"{path}/videos"))

    creators = spark.read.parquet(sinks.write_parquet(creator_features(channels, videos), f"{path}/creators"))
    campaigns = read_table(spark, root, "campaigns")
    return write_campaigns(scored_pool(spark, root, creators, campaigns, full=creators), campaigns, f"{path}/campaigns")
