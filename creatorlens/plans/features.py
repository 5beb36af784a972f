"""Feature jobs over the stored channel and video snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import features, labels, snapshots
from creatorlens.session import materialize_versioned, run_folder
from creatorlens.sources.tables import read_table, table_path
from creatorlens.sources import sinks


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "channels"), read_table(spark, root, "videos")


def current_channels(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per channel."""
    return snapshots.current_channels(read_table(spark, root, "channels"))


def current_videos(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per video with parsed publish time."""
    return snapshots.current_videos(read_table(spark, root, "videos"))


def recent_videos(spark: SparkSession, root: str, n: int = snapshots.RECENT_VIDEOS) -> DataFrame:
    """Each channel's n most recent videos with their position."""
    cur = snapshots.current_videos(read_table(spark, root, "videos"))
    return snapshots.recent_videos(cur, n).select("channel_id", "video_id", "published_at", "position")


def engagement_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-creator view, like, comment and engagement statistics."""
    return features.engagement_features(*_tables(spark, root))


def posting_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per-creator uploads per week."""
    return features.posting_frequency(*_tables(spark, root))


def loyalty_and_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per-creator loyalty ratio, size band and engagement band."""
    return features.loyalty_and_bands(*_tables(spark, root))


def creator_table(spark: SparkSession, root: str, as_of: str = features.AS_OF) -> DataFrame:
    """The creator feature table computed from the stored snapshots (not written)."""
    return features.creator_features(*_tables(spark, root), as_of=as_of)


def stored_creators(spark: SparkSession, root: str) -> DataFrame:
    """The creator feature table, materialised once per version of the
    channel and video tables and read by the jobs that need it."""
    inputs = [table_path(root, "channels"), table_path(root, "videos")]
    return materialize_versioned(spark, lambda: creator_table(spark, root), "creators", inputs)


def creator_feature_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Compute the 28-column creator feature table, write it as Parquet and
    return the written table."""
    path = out_dir or run_folder(spark, "creator_features")
    sinks.write_parquet(stored_creators(spark, root), path)
    return spark.read.parquet(path)


def match_votes(spark: SparkSession, root: str) -> DataFrame:
    """The five rule votes and the match label of every creator."""
    return labels.match_votes(stored_creators(spark, root))


def roi_points(spark: SparkSession, root: str) -> DataFrame:
    """Rule points and the ROI band of every creator."""
    return labels.roi_points_table(stored_creators(spark, root))
