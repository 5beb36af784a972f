"""Reduce repeated collections to the current state of each channel and video.

Channels and videos are collected again over time; every collection is kept
as a snapshot row.  Feature jobs work on the latest snapshot of each entity
and on each channel's most recent uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.parsing import parse_utc

# Number of recent uploads per channel that every video statistic covers.
RECENT_VIDEOS = 30


def latest_per_key(df: DataFrame, key: str, order_col: str = "collected_at") -> DataFrame:
    """Keep the row with the greatest ``order_col`` per ``key``.

    ``max_by`` lets each map task reduce its own snapshots before the shuffle,
    so a key with many snapshots doesn't land whole in one task.  As it keeps
    text columns, Spark sorts the rows by key for it.  Rows that tie on
    (key, order_col) are identical copies, so the pick among them is free."""
    others = [c for c in df.columns if c != key]
    latest = (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
        .select(key, *[F.col("_row." + c).alias(c) for c in others])
    )
    return latest.select(*df.columns)


CURRENT_VIDEO_COLUMNS = (
    "video_id", "channel_id", "published_at", "category_id", "tags",
    "view_count", "like_count", "comment_count", "collected_at",
)
# The columns every per-creator video statistic needs.
STATISTIC_VIDEO_COLUMNS = (
    "video_id", "channel_id", "published_at", "view_count", "like_count",
    "comment_count", "collected_at",
)


def current_channels(channels: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The latest snapshot of every channel, columns unchanged.

    ``columns`` prunes the snapshot before the reduction (the reduction keeps
    whole rows, so pruning afterwards would not reach the scan)."""
    if columns is not None:
        keep = ["channel_id"] + [c for c in columns if c not in ("channel_id", "collected_at")] + ["collected_at"]
        channels = channels.select(*keep)
    return latest_per_key(channels, "channel_id")


def current_videos(videos: DataFrame, columns: tuple[str, ...] = CURRENT_VIDEO_COLUMNS) -> DataFrame:
    """The latest snapshot of every video with ``published_at`` parsed to a
    UTC timestamp (bad text becomes NULL).  Only ``columns`` are kept."""
    latest = latest_per_key(videos.select(*columns), "video_id")
    if "published_at" in columns:
        latest = latest.withColumn("published_at", parse_utc(F.col("published_at")))
    return latest


def recent_videos(current: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """Each channel's ``n`` most recent videos with their 1-based position.

    Order: published_at descending with unknown times last, then video_id.
    The ``row_number() <= n`` filter is planned as a window group limit, which
    Spark also applies per map task before the shuffle, so a channel with a
    huge upload history ships at most ``n`` rows from each task."""
    w = Window.partitionBy("channel_id").orderBy(
        F.col("published_at").desc_nulls_last(), F.col("video_id").asc()
    )
    return (
        current.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
    )


# DuckDB forms of the same reductions, shared by the oracle queries.  Each is
# a list of CTE definitions over the base tables `channels` and `videos`.
PARSE_UTC_SQL = (
    "CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z$') "
    "THEN timezone('UTC', coalesce(try_strptime({0}, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ'))) END"
)

CURRENT_CHANNELS_CTE = """
cur_channels AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY collected_at DESC) AS _rn
    FROM channels) WHERE _rn = 1
)"""

CURRENT_VIDEOS_CTE = """
cur_videos AS (
  SELECT video_id, channel_id, {parsed} AS published_at, category_id, tags,
         view_count, like_count, comment_count, collected_at
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC) AS _rn
        FROM videos) WHERE _rn = 1
)""".format(parsed=PARSE_UTC_SQL.format("published_at"))

RECENT_VIDEOS_CTE = """
recent AS (
  SELECT * FROM (
    SELECT channel_id, video_id, published_at, view_count, like_count, comment_count,
           row_number() OVER (PARTITION BY channel_id
                              ORDER BY published_at DESC NULLS LAST, video_id ASC) AS position
    FROM cur_videos) WHERE position <= 30
)"""

CURRENT_CHANNELS_SQL = "WITH" + CURRENT_CHANNELS_CTE + "\nSELECT * FROM cur_channels"

CURRENT_VIDEOS_SQL = "WITH" + CURRENT_VIDEOS_CTE + "\nSELECT * FROM cur_videos"

RECENT_VIDEOS_SQL = (
    "WITH" + CURRENT_VIDEOS_CTE + "," + RECENT_VIDEOS_CTE
    + "\nSELECT channel_id, video_id, published_at, position::INTEGER AS position FROM recent"
)
