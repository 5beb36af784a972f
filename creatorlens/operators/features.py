"""Per-creator features from channel and video snapshots.

One plan: the latest snapshot per video, each channel's 30 most recent
uploads (window group limit), one aggregate per channel over them, and one
left join to the latest channel snapshots.  Both sides of the join come out
hash-partitioned on ``channel_id``, so the join adds no further shuffle of
the video side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.bands import er_band, size_band
from creatorlens.functions.parsing import parse_utc, utc_literal, whole_days_between
from creatorlens.operators import labels
from creatorlens.operators.snapshots import (
    CURRENT_CHANNELS_CTE,
    CURRENT_VIDEOS_CTE,
    PARSE_UTC_SQL,
    RECENT_VIDEOS,
    RECENT_VIDEOS_CTE,
    STATISTIC_VIDEO_COLUMNS,
    current_channels,
    current_videos,
    recent_videos,
)

# Instant up to which channel ages are measured.
AS_OF = "2027-01-01T00:00:00Z"

# The 24 model features in training order, as they follow the merge order of
# the feature table (identifiers and labels excluded).
FEATURE_ORDER = (
    "subscriber_count", "total_views", "video_count", "country", "niche",
    "channel_age_months", "avg_views", "median_views", "std_views",
    "total_video_views", "avg_likes", "total_likes", "avg_comments",
    "total_comments", "avg_engagement_rate", "median_engagement_rate",
    "er_stability", "videos_collected", "view_stability", "view_consistency",
    "posts_per_week", "subscriber_view_ratio", "size_band", "er_band",
)
CATEGORICAL_FEATURES = ("country", "niche", "size_band", "er_band")

CREATOR_COLUMNS = ("channel_id", "title") + FEATURE_ORDER + ("match_quality", "roi_band")

# What the feature table takes from a channel's latest snapshot.
CHANNEL_ATTRIBUTES = ("title", "subscriber_count", "total_views", "video_count", "country", "niche", "created_at")

ENGAGEMENT_COLUMNS = (
    "channel_id", "avg_views", "median_views", "std_views", "total_video_views",
    "avg_likes", "total_likes", "avg_comments", "total_comments",
    "avg_engagement_rate", "median_engagement_rate", "er_stability",
    "videos_collected", "view_stability", "view_consistency",
)


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """Per-video engagement rate (likes + comments) / (views + 1), uncapped."""
    return (likes + comments) / (views + F.lit(1))


def posts_per_week(k: Column, first: Column, last: Column) -> Column:
    """Uploads per week: 0 below two timed uploads, else k / max(days / 7, 1)."""
    days = whole_days_between(first, last)
    return F.when(k < 2, F.lit(0.0)).otherwise(k / F.greatest(days / F.lit(7.0), F.lit(1.0)))


def recent_channel_videos(channel_ids: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """The ``n`` most recent current videos of the given channels.

    The per-channel limit comes before the join with the channel ids: its
    partial form then runs before the shuffle on channel_id, so a channel
    with a huge share of all videos ships at most ``n`` rows per task (a
    join first would shuffle every row of that channel to one task)."""
    cur = current_videos(videos, STATISTIC_VIDEO_COLUMNS)
    return recent_videos(cur, n).join(channel_ids, "channel_id", "left_semi")


def video_statistics(recent: DataFrame) -> DataFrame:
    """All per-channel video statistics in a single aggregate.

    A NULL count counts as 0.  Deviations are sample deviations (NULL for a
    single video).  ``view_consistency`` compares each video with its
    channel's mean, taken by an unordered window over the same partitioning."""
    views = F.coalesce(F.col("view_count"), F.lit(0))
    likes = F.coalesce(F.col("like_count"), F.lit(0))
    comments = F.coalesce(F.col("comment_count"), F.lit(0))
    v = recent.select(
        "channel_id", "video_id", "published_at",
        views.alias("views"), likes.alias("likes"), comments.alias("comments"),
    ).withColumn("rate", engagement_rate(F.col("likes"), F.col("comments"), F.col("views")))
    v = v.withColumn("_mean_views", F.avg("views").over(Window.partitionBy("channel_id")))
    stats = v.groupBy("channel_id").agg(
        F.avg("views").alias("avg_views"),
        F.median("views").alias("median_views"),
        F.stddev_samp("views").alias("std_views"),
        F.sum("views").alias("total_video_views"),
        F.avg("likes").alias("avg_likes"),
        F.sum("likes").alias("total_likes"),
        F.avg("comments").alias("avg_comments"),
        F.sum("comments").alias("total_comments"),
        F.avg("rate").alias("avg_engagement_rate"),
        F.median("rate").alias("median_engagement_rate"),
        F.stddev_samp("rate").alias("er_stability"),
        F.count("video_id").alias("videos_collected"),
        F.avg((F.col("views") >= F.lit(0.5) * F.col("_mean_views")).cast("double")).alias("view_consistency"),
        F.count("published_at").alias("_timed"),
        F.min("published_at").alias("_first"),
        F.max("published_at").alias("_last"),
    )
    return stats.select(
        "*",
        (F.col("std_views") / (F.col("avg_views") + F.lit(1))).alias("view_stability"),
        posts_per_week(F.col("_timed"), F.col("_first"), F.col("_last")).alias("posts_per_week"),
    ).drop("_timed", "_first", "_last")


def channel_video_statistics(channels: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """Video statistics of every current channel that has at least one video."""
    ids = channels.select("channel_id").distinct()
    return video_statistics(recent_channel_videos(ids, videos, n))


def engagement_features(channels: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """View, like, comment and engagement-rate statistics per creator."""
    return channel_video_statistics(channels, videos, n).select(*ENGAGEMENT_COLUMNS)


def posting_frequency(channels: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """Uploads per week per creator over its recent videos."""
    return channel_video_statistics(channels, videos, n).select("channel_id", "posts_per_week")


def loyalty_ratio(avg_views: Column, subscribers: Column) -> Column:
    """avg_views / (subscribers + 1) clipped to [0, 10]; NULL subscribers count
    as 1; NULL when the creator has no videos."""
    raw = avg_views / (F.coalesce(subscribers, F.lit(1)) + F.lit(1))
    return F.when(avg_views.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(10.0)))


def loyalty_and_bands(channels: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """Loyalty ratio, size band and engagement band of every current channel."""
    cur = current_channels(channels, ("subscriber_count",))
    stats = video_statistics(recent_channel_videos(cur.select("channel_id"), videos, n))
    return cur.select("channel_id", "subscriber_count").join(stats, "channel_id", "left").select(
        "channel_id",
        loyalty_ratio(F.col("avg_views"), F.col("subscriber_count")).alias("subscriber_view_ratio"),
        size_band(F.col("subscriber_count")).alias("size_band"),
        er_band(F.col("avg_engagement_rate")).alias("er_band"),
    )


def channel_age_months(created_at_text: Column, as_of: str = AS_OF, missing: float = 0.0) -> Column:
    """Whole days from creation to ``as_of`` divided by 30; unparseable or
    NULL text gives ``missing``."""
    created = parse_utc(created_at_text)
    days = whole_days_between(created, utc_literal(as_of))
    return F.coalesce(days / F.lit(30.0), F.lit(float(missing)))


def fill_missing(df: DataFrame) -> DataFrame:
    """Every NULL becomes 0, and '0' for text columns."""
    return df.fillna(0).fillna("0")


def creator_features(channels: DataFrame, videos: DataFrame, as_of: str = AS_OF,
                     n: int = RECENT_VIDEOS) -> DataFrame:
    """The 28-column creator feature table with both rule labels.

    One row per current channel; channels without videos keep zeros (and
    er_band '0'); videos of unknown channels are ignored."""
    cur = current_channels(channels, CHANNEL_ATTRIBUTES)
    return features_of(cur, recent_channel_videos(cur.select("channel_id"), videos, n), as_of)


def features_of(current: DataFrame, recent: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The same from the current channels and their recent videos."""
    joined = current.select("channel_id", *CHANNEL_ATTRIBUTES).join(video_statistics(recent), "channel_id", "left")
    derived = joined.select(
        "channel_id", "title", "subscriber_count", "total_views", "video_count", "country", "niche",
        channel_age_months(F.col("created_at"), as_of).alias("channel_age_months"),
        "avg_views", "median_views", "std_views", "total_video_views",
        "avg_likes", "total_likes", "avg_comments", "total_comments",
        "avg_engagement_rate", "median_engagement_rate", "er_stability",
        "videos_collected", "view_stability", "view_consistency", "posts_per_week",
        loyalty_ratio(F.col("avg_views"), F.col("subscriber_count")).alias("subscriber_view_ratio"),
        size_band(F.col("subscriber_count")).alias("size_band"),
        er_band(F.col("avg_engagement_rate")).alias("er_band"),
    )
    return labels.with_labels(fill_missing(derived)).select(*CREATOR_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB oracle queries over the base tables `channels` and `videos`.

VIDEO_STATS_CTE = """
rv AS (
  SELECT r.channel_id, r.video_id, r.published_at,
         coalesce(view_count, 0) AS views, coalesce(like_count, 0) AS likes,
         coalesce(comment_count, 0) AS comments,
         (coalesce(like_count, 0) + coalesce(comment_count, 0)) / (coalesce(view_count, 0) + 1) AS rate
  FROM recent r WHERE r.channel_id IN (SELECT channel_id FROM cur_channels)
),
rvm AS (SELECT *, avg(views) OVER (PARTITION BY channel_id) AS mean_views FROM rv),
stats AS (
  SELECT channel_id,
         avg(views) AS avg_views, median(views)::DOUBLE AS median_views, stddev_samp(views) AS std_views,
         sum(views)::BIGINT AS total_video_views, avg(likes) AS avg_likes, sum(likes)::BIGINT AS total_likes,
         avg(comments) AS avg_comments, sum(comments)::BIGINT AS total_comments,
         avg(rate) AS avg_engagement_rate, median(rate) AS median_engagement_rate,
         stddev_samp(rate) AS er_stability, count(video_id) AS videos_collected,
         stddev_samp(views) / (avg(views) + 1) AS view_stability,
         avg(CASE WHEN views >= 0.5 * mean_views THEN 1.0 ELSE 0.0 END) AS view_consistency,
         CASE WHEN count(published_at) < 2 THEN 0.0
              ELSE count(published_at) / greatest(
                floor((epoch_us(max(published_at)) - epoch_us(min(published_at))) / 86400000000) / 7.0, 1.0)
         END AS posts_per_week
  FROM rvm GROUP BY channel_id
)"""

_FEATURE_CTES = CURRENT_CHANNELS_CTE + "," + CURRENT_VIDEOS_CTE + "," + RECENT_VIDEOS_CTE + "," + VIDEO_STATS_CTE

ENGAGEMENT_FEATURES_SQL = "WITH" + _FEATURE_CTES + "\nSELECT " + ", ".join(ENGAGEMENT_COLUMNS) + " FROM stats"

POSTING_FREQUENCY_SQL = "WITH" + _FEATURE_CTES + "\nSELECT channel_id, posts_per_week FROM stats"

_LOYALTY_SQL = (
    "CASE WHEN s.avg_views IS NOT NULL THEN least(greatest(s.avg_views / (coalesce(c.subscriber_count, 1) + 1), 0.0), 10.0) END"
)
_SIZE_SQL = (
    "CASE WHEN coalesce(c.subscriber_count, 0) < 10000 THEN 'nano' WHEN coalesce(c.subscriber_count, 0) < 100000 THEN 'micro' "
    "WHEN coalesce(c.subscriber_count, 0) < 1000000 THEN 'mid' ELSE 'mega' END"
)
_ER_SQL = (
    "CASE WHEN s.avg_engagement_rate IS NULL THEN NULL WHEN s.avg_engagement_rate < 0.02 THEN 'low' "
    "WHEN s.avg_engagement_rate < 0.05 THEN 'medium' ELSE 'high' END"
)

LOYALTY_AND_BANDS_SQL = (
    "WITH" + _FEATURE_CTES
    + "\nSELECT c.channel_id, " + _LOYALTY_SQL + " AS subscriber_view_ratio, "
    + _SIZE_SQL + " AS size_band, " + _ER_SQL + " AS er_band "
    + "FROM cur_channels c LEFT JOIN stats s USING (channel_id)"
)

CREATOR_FEATURES_CTE = (
    _FEATURE_CTES
    + """,
raw_feat AS (
  SELECT c.channel_id, c.title, c.subscriber_count, c.total_views, c.video_count, c.country, c.niche,
         coalesce(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us({created})) / 86400000000) / 30.0, 0.0)
           AS channel_age_months,
         s.avg_views, s.median_views, s.std_views, s.total_video_views, s.avg_likes, s.total_likes,
         s.avg_comments, s.total_comments, s.avg_engagement_rate, s.median_engagement_rate, s.er_stability,
         s.videos_collected, s.view_stability, s.view_consistency, s.posts_per_week,
         {loyalty} AS subscriber_view_ratio, {size} AS size_band, {er} AS er_band
  FROM cur_channels c LEFT JOIN stats s USING (channel_id)
),
feat AS (
  SELECT channel_id, title, coalesce(subscriber_count, 0) AS subscriber_count,
         coalesce(total_views, 0) AS total_views, coalesce(video_count, 0) AS video_count,
         coalesce(country, '0') AS country, coalesce(niche, '0') AS niche, channel_age_months,
         coalesce(avg_views, 0) AS avg_views, coalesce(median_views, 0) AS median_views,
         coalesce(std_views, 0) AS std_views, coalesce(total_video_views, 0) AS total_video_views,
         coalesce(avg_likes, 0) AS avg_likes, coalesce(total_likes, 0) AS total_likes,
         coalesce(avg_comments, 0) AS avg_comments, coalesce(total_comments, 0) AS total_comments,
         coalesce(avg_engagement_rate, 0) AS avg_engagement_rate,
         coalesce(median_engagement_rate, 0) AS median_engagement_rate,
         coalesce(er_stability, 0) AS er_stability, coalesce(videos_collected, 0) AS videos_collected,
         coalesce(view_stability, 0) AS view_stability, coalesce(view_consistency, 0) AS view_consistency,
         coalesce(posts_per_week, 0) AS posts_per_week,
         coalesce(subscriber_view_ratio, 0) AS subscriber_view_ratio,
         coalesce(size_band, '0') AS size_band, coalesce(er_band, '0') AS er_band
  FROM raw_feat
),
voted AS (SELECT *, {votes} FROM feat),
creators AS (
  SELECT * EXCLUDE (vote_engagement, vote_loyalty, vote_consistency, vote_cadence, vote_micro, n_cast, n_yes),
         CASE WHEN n_cast > 0 THEN (CASE WHEN 2 * n_yes >= n_cast THEN 1 ELSE 0 END)
              ELSE (CASE WHEN avg_engagement_rate > 0.02 THEN 1 ELSE 0 END) END::INTEGER AS match_quality,
         CASE WHEN {points} >= 4 THEN 2 WHEN {points} >= 2 THEN 1 ELSE 0 END::INTEGER AS roi_band
  FROM (SELECT *,
          (vote_engagement IS NOT NULL)::INT + (vote_loyalty IS NOT NULL)::INT + (vote_consistency IS NOT NULL)::INT
            + (vote_cadence IS NOT NULL)::INT + (vote_micro IS NOT NULL)::INT AS n_cast,
          coalesce(vote_engagement, 0) + coalesce(vote_loyalty, 0) + coalesce(vote_consistency, 0)
            + coalesce(vote_cadence, 0) + coalesce(vote_micro, 0) AS n_yes
        FROM voted)
)""".format(
        created=PARSE_UTC_SQL.format("c.created_at"),
        loyalty=_LOYALTY_SQL, size=_SIZE_SQL, er=_ER_SQL,
        votes=labels.VOTES_SQL_COLUMNS, points=labels.POINTS_SQL,
    )
)

CREATOR_FEATURES_SQL = "WITH" + CREATOR_FEATURES_CTE + "\nSELECT " + ", ".join(CREATOR_COLUMNS) + " FROM creators"

MATCH_VOTES_SQL = (
    "WITH" + CREATOR_FEATURES_CTE
    + """
SELECT channel_id, vote_engagement, vote_loyalty, vote_consistency, vote_cadence, vote_micro,
       ((vote_engagement IS NOT NULL)::INT + (vote_loyalty IS NOT NULL)::INT + (vote_consistency IS NOT NULL)::INT
        + (vote_cadence IS NOT NULL)::INT + (vote_micro IS NOT NULL)::INT) AS votes_cast, match_quality
FROM (SELECT channel_id, match_quality, {votes} FROM creators)""".format(votes=labels.VOTES_SQL_COLUMNS)
)

ROI_POINTS_SQL = (
    "WITH" + CREATOR_FEATURES_CTE
    + "\nSELECT channel_id, {points}::INTEGER AS points, roi_band FROM creators".format(points=labels.POINTS_SQL)
)
