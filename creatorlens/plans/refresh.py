"""Incremental feature refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions.parsing import utc_literal
from creatorlens.operators import refresh
from creatorlens.session import run_folder
from creatorlens.sources.tables import read_table

REFRESH_CUTOFF = "2026-01-01T00:00:00Z"
REFRESH_COLUMNS = ("channel_id", "avg_engagement_rate", "posts_per_week", "subscriber_view_ratio", "size_band",
                   "match_quality", "roi_band")


def feature_refresh_incremental(spark: SparkSession, root: str, cutoff: str = REFRESH_CUTOFF,
                                folder: str | None = None) -> DataFrame:
    """Build the feature table and its state from snapshots collected before ``cutoff``,
    then merge the later snapshots into them."""
    channels = read_table(spark, root, "channels")
    videos = read_table(spark, root, "videos")
    before = F.col("collected_at") < utc_literal(cutoff)
    stored = refresh.CreatorState.build(channels.filter(before), videos.filter(before))
    merged = refresh.refresh_once(spark, folder or run_folder(spark, "feature_refresh"), stored,
                                  channels.filter(~before), videos.filter(~before), videos.filter(before))
    return merged.features.select(*REFRESH_COLUMNS)
