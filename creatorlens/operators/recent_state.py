"""The recent videos of every channel as a small table that new snapshots are merged into.

Per-creator statistics cover a channel's 30 most recent videos.  Keeping just these
rows lets a refresh read a channel's state instead of all snapshots ever collected.

Two things can make a video matter again that the state left out: a snapshot that
changes the publish time of a kept video, and a late snapshot that is older than what
the channel had shown before.  The merge marks those channels as ``unsure``, and only
they are built again from their whole history.  A video never changes its channel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.snapshots import RECENT_VIDEOS, STATISTIC_VIDEO_COLUMNS, current_videos, recent_videos

#: ``more``: older videos of the channel were left out; ``seen``: its latest collection so far.
STATE_COLUMNS = (*STATISTIC_VIDEO_COLUMNS, "more", "seen")


def recent_state(videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """The state of every channel, from all snapshots."""
    return _limited(_arrivals(videos), n).select(*STATE_COLUMNS)


def _arrivals(videos: DataFrame) -> DataFrame:
    """The latest snapshot of each video, as rows that no state holds yet."""
    seen = videos.groupBy("channel_id").agg(F.max("collected_at").alias("seen"))
    return current_videos(videos, STATISTIC_VIDEO_COLUMNS).join(seen, "channel_id").select(
        "*", F.lit(False).alias("more"), F.lit(False).alias("known"), F.lit(False).alias("moved"), F.lit(None).cast("timestamp").alias("before"))


def _limited(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` most recent videos a channel.  One more is ranked, to see whether any is left out."""
    channel = Window.partitionBy("channel_id")
    late = ~F.col("known") & (F.col("collected_at") < F.col("before")) & (F.col("position") <= n)
    return (
        recent_videos(rows, n + 1)
        .withColumn("unsure", F.max(F.col("more") & (F.col("moved") | late)).over(channel))
        .withColumn("more", F.max(F.col("more") | (F.col("position") > n)).over(channel))
        .withColumn("seen", F.max("seen").over(channel))
        .where(F.col("position") <= n)
    )


def merged_state(state: DataFrame, videos: DataFrame, n: int = RECENT_VIDEOS) -> DataFrame:
    """The new state of all channels that ``videos`` brings snapshots of, with a column
    ``unsure`` for channels whose state cannot tell."""
    new = _arrivals(videos)
    channels = new.groupBy("channel_id").agg(F.max("seen").alias("_new"))
    old = state.join(channels, "channel_id")
    before = old.groupBy("channel_id").agg(F.max("seen").alias("_before"), F.max("more").alias("_more"))
    old = old.select(*STATISTIC_VIDEO_COLUMNS, F.lit(True).alias("known"))
    both = old.unionByName(new.select(*old.columns))
    values = [c for c in STATISTIC_VIDEO_COLUMNS if c != "video_id"]
    time = F.coalesce("published_at", F.timestamp_seconds(F.lit(0)))
    rows = both.groupBy("video_id").agg(
        F.max_by(F.struct(*values), "collected_at").alias("row"), F.max("known").alias("known"),
        (F.max("known") & (F.min(time) < F.max(time))).alias("moved"))
    rows = rows.select("video_id", "row.*", "known", "moved").join(channels, "channel_id").join(before, "channel_id", "left").select(
        *STATISTIC_VIDEO_COLUMNS, "known", "moved", F.greatest("_new", "_before").alias("seen"),
        F.coalesce("_more", F.lit(False)).alias("more"), F.col("_before").alias("before"))
    return _limited(rows, n).select(*STATE_COLUMNS, "unsure")


def settled_state(merged: DataFrame, history: Callable[[DataFrame], DataFrame], n: int = RECENT_VIDEOS) -> DataFrame:
    """``merged`` with its unsure channels built from their whole history.

    ``history`` returns all snapshots of the channels in a table of ids, those just
    merged included; it is only called if there are unsure channels.  ``merged`` should
    be a stored table, as it is read several times."""
    unsure = merged.where("unsure").select("channel_id").distinct()
    sure = merged.where("not unsure").select(*STATE_COLUMNS)
    return sure.unionByName(recent_state(history(unsure), n)) if unsure.take(1) else sure
