"""Incremental refresh of the stored creator feature table.

Next to the features, a store keeps each channel's latest snapshot and the state of its
recent videos.  New snapshots are merged into both, and the creators they touch are
computed from there, so a refresh doesn't read the snapshots collected before; the rare
channels whose state is unsure are the exception.  The result equals a full rebuild.

Which snapshots were applied is recorded: a restart, or a second run with the same new
rows, returns the stored result without computing it again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.features import CHANNEL_ATTRIBUTES, features_of
from creatorlens.operators.recent_state import merged_state, recent_state, settled_state
from creatorlens.operators.snapshots import current_channels
from creatorlens.session import materialize
from creatorlens.sources.sinks import read_once, write_once


@dataclass
class CreatorState:
    """The stored tables of a refresh."""

    features: DataFrame
    channels: DataFrame
    videos: DataFrame

    @classmethod
    def build(cls, channels: DataFrame, videos: DataFrame) -> CreatorState:
        """The tables computed from all snapshots."""
        current = materialize(current_channels(channels, CHANNEL_ATTRIBUTES), "current_channels")
        recent = materialize(recent_state(videos), "recent_videos")
        return cls(materialize(features_of(current, recent), "creator_features"), current, recent)


def _replaced(stored: DataFrame, rows: DataFrame) -> DataFrame:
    return stored.join(rows.select("channel_id").distinct(), "channel_id", "left_anti").unionByName(rows.select(*stored.columns))


def refresh(state: CreatorState, new_channels: DataFrame, new_videos: DataFrame, old_videos: DataFrame,
            folder: str) -> CreatorState:
    """Merge new snapshots into the stored tables and write them below ``folder``.

    ``old_videos`` are the video snapshots merged before; only those of unsure channels are read."""
    def history(channels: DataFrame) -> DataFrame:
        return old_videos.unionByName(new_videos).join(channels, "channel_id", "left_semi")

    fresh = current_channels(new_channels, CHANNEL_ATTRIBUTES)
    latest = current_channels(state.channels.join(fresh.select("channel_id"), "channel_id", "left_semi").unionByName(
        fresh.select(*state.channels.columns)), CHANNEL_ATTRIBUTES)
    channels = write_once(_replaced(state.channels, materialize(latest, "new_channels")), os.path.join(folder, "channels"))
    recent = materialize(settled_state(materialize(merged_state(state.videos, new_videos), "merged_videos"), history), "new_videos")
    videos = write_once(_replaced(state.videos, recent), os.path.join(folder, "videos"))

    touched = materialize(new_channels.select("channel_id").union(new_videos.select("channel_id")).distinct(), "touched")
    features = features_of(channels.join(touched, "channel_id", "left_semi"), videos.join(touched, "channel_id", "left_semi"))
    features = write_once(_replaced(state.features, materialize(features, "new_features")), os.path.join(folder, "features"))
    return CreatorState(features, channels, videos)


def applied_key(new_channels: DataFrame, new_videos: DataFrame) -> str:
    """An order-independent fingerprint of the new snapshot rows."""
    def part(df, cols):
        r = df.agg(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"), F.count(F.lit(1)).alias("n")).first()
        return f"{r['n']}_{str(r['h']).replace('-', 'm')}"
    return "c" + part(new_channels, ["channel_id", "collected_at"]) + "_v" + part(new_videos, ["video_id", "collected_at"])


def refresh_once(spark: SparkSession, folder: str, state: CreatorState, new_channels: DataFrame, new_videos: DataFrame,
                 old_videos: DataFrame) -> CreatorState:
    """Apply one set of new snapshots at most once: the merged tables are written under
    the fingerprint of the new rows, the features last, and found there by later runs."""
    path = os.path.join(folder, "applied", applied_key(new_channels, new_videos))
    features = read_once(spark, os.path.join(path, "features"))
    if features is not None:
        return CreatorState(features, *(read_once(spark, os.path.join(path, name)) for name in ("channels", "videos")))
    return refresh(state, new_channels, new_videos, old_videos, path)
