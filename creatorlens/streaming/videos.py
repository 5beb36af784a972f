"""Per-creator engagement features kept current while video snapshots land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from creatorlens.operators.features import video_statistics
from creatorlens.operators.recent_state import merged_state, recent_state, settled_state
from creatorlens.session import materialize
from creatorlens.sources.tables import VIDEOS
from creatorlens.streaming.common import latest_version, read_batches, read_newest_buckets, run_available, write_batch

STREAM_FEATURE_COLUMNS = ("channel_id", "avg_views", "avg_engagement_rate", "er_stability", "videos_collected",
                          "view_consistency")
# Snapshots and states are stored by channel in so many parts, so that a batch reads only those of its channels.
BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("channel_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def video_feature_stream(spark: SparkSession, landing: str, channels: DataFrame, checkpoint: str, out: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Consume landed video snapshots in any order and keep the features of their
    creators current (latest snapshot per video, 30 most recent videos per channel).

    Each batch is merged into the stored state of the channels it touches.  All snapshots
    are kept too, but only read for channels whose state cannot tell.  Batches write the
    whole buckets of states they change, so a replayed batch starts from the same state
    and finds its output already written."""
    stream = spark.readStream.schema(VIDEOS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    snapshots, states, features = (os.path.join(out, name) for name in ("snapshots", "states", "features"))
    known = channels.select("channel_id").distinct()
    stored = StructType(VIDEOS.fields + [StructField("bucket", IntegerType()), StructField("batch", IntegerType())])
    state_schema = recent_state(spark.createDataFrame([], VIDEOS)).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = write_batch(batch.select("*", _bucket()), snapshots, batch_id, partition_by=["bucket"])
        buckets = [r[0] for r in landed.select("bucket").distinct().collect()]

        def history(unsure: DataFrame) -> DataFrame:
            seen = read_batches(spark, snapshots, stored).where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
            return seen.join(unsure, "channel_id", "left_semi").select(*VIDEOS.fieldNames())

        old = read_newest_buckets(spark, states, buckets, batch_id, state_schema)
        merged = materialize(merged_state(old, landed.select(*VIDEOS.fieldNames())), "merged_videos")
        new = materialize(settled_state(merged, history), "new_videos")
        kept = old.join(new.select("channel_id").distinct(), "channel_id", "left_anti")
        write_batch(kept.unionByName(new).select("*", _bucket()), states, batch_id, partition_by=["bucket"])
        stats = video_statistics(new.join(known, "channel_id", "left_semi"))
        write_batch(stats.select(*STREAM_FEATURE_COLUMNS), features, batch_id)

    run_available(stream.writeStream.foreachBatch(apply), checkpoint)
    return current_video_features(spark, out)


def current_video_features(spark: SparkSession, out: str) -> DataFrame:
    versions = read_batches(spark, os.path.join(out, "features"))
    if versions is None:
        return spark.createDataFrame([], ", ".join(f"{c} double" if c != "channel_id" else "channel_id string"
                                                    for c in STREAM_FEATURE_COLUMNS))
    return latest_version(versions, ["channel_id"]).select(*STREAM_FEATURE_COLUMNS)
