"""Creator registration as landed lookups and listings keep arriving."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.collection import latest_items
from creatorlens.operators.id_index import IdIndex
from creatorlens.operators.onboarding import CreatorStore
from creatorlens.session import materialize
from creatorlens.sources import payloads as landed
from creatorlens.sources.tables import CHANNEL_PAYLOADS, VIDEO_PAYLOADS
from creatorlens.streaming.common import latest_version, read_batches, run_available, write_batch

# Both landed streams projected to one schema so a single micro-batch sees
# lookups and listings together.
_COMMON = ("kind", "fetch_id", "key", "fetched_at", "http_status", "body")


def _lookups(stream: DataFrame) -> DataFrame:
    return stream.select(F.lit("channel").alias("kind"), "fetch_id", F.col("requested").alias("key"),
                         "fetched_at", "http_status", "body")


def _listings(stream: DataFrame) -> DataFrame:
    return stream.select(F.lit("video").alias("kind"), "fetch_id", F.col("channel_id").alias("key"),
                         "fetched_at", F.lit(200).alias("http_status"), "body")


def payload_registration_stream(spark: SparkSession, channel_landing: str, video_landing: str,
                                store: CreatorStore, known_before: DataFrame, checkpoint: str, out: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Register channels of landed lookups into ``store``; each new channel
    exactly once, with the video rows of its listings.  A listing that lands
    before its channel's lookup is kept until the lookup lands.

    ``known_before`` lists the channel ids stored before the stream began:
    an arrival is 'exists' when it was among them, else 'inserted'.  Appends
    leave out what is stored, so a replayed batch writes nothing twice, and
    the checkpoint resumes after the last committed batch.  With an indexed
    ``store``, batches look up only ids that the indexes take for stored."""
    lookups = spark.readStream.schema(CHANNEL_PAYLOADS).option("maxFilesPerTrigger", files_per_batch).parquet(channel_landing)
    listings = spark.readStream.schema(VIDEO_PAYLOADS).option("maxFilesPerTrigger", files_per_batch).parquet(video_landing)
    both = _lookups(lookups).unionByName(_listings(listings))
    known_ids = IdIndex(lambda: known_before, ["channel_id"], os.path.join(out, "known_ids"))
    early = os.path.join(out, "early_listings")

    def apply(batch: DataFrame, batch_id: int) -> None:
        cp = batch.filter(F.col("kind") == "channel").select(
            "fetch_id", F.col("key").alias("requested"), "fetched_at", "http_status", "body"
        )
        vp = batch.filter(F.col("kind") == "video").select(
            "fetch_id", F.col("key").alias("channel_id"), "fetched_at", "body"
        )
        arrivals = materialize(latest_items(landed.flatten_channels(cp), cp.select("fetch_id", "fetched_at")), "arrivals")
        videos = materialize(landed.flatten_videos(vp), "listed_videos")
        seen = arrivals.select("channel_id").union(videos.select("channel_id"))
        known = materialize(known_ids.stored(seen).withColumn("_known", F.lit(True)), "known_ids")
        outcome = arrivals.select("channel_id").distinct().join(known, "channel_id", "left").select(
            "channel_id", F.when(F.col("_known"), "exists").otherwise("inserted").alias("status")
        )
        outcome = write_batch(outcome, os.path.join(out, "outcomes"), batch_id)
        store.append_new("channels", arrivals.join(known, "channel_id", "left_anti"), ["channel_id"])
        videos = videos.join(known, "channel_id", "left_anti")
        registered = materialize(
            store.stored_ids("channels", videos, ["channel_id"]).join(known, "channel_id", "left_anti"), "registered_ids")
        write_batch(videos.join(registered, "channel_id", "left_anti"), early, batch_id)
        new = outcome.filter(F.col("status") == "inserted").select("channel_id")
        waiting = read_batches(spark, early).drop("batch").join(new, "channel_id", "left_semi")
        rows = videos.join(registered, "channel_id", "left_semi").unionByName(waiting)
        store.append_new("videos", rows.dropDuplicates(["video_id"]), ["video_id"])

    run_available(both.writeStream.foreachBatch(apply), checkpoint)
    return registration_outcomes(spark, out)


def registration_outcomes(spark: SparkSession, out: str) -> DataFrame:
    versions = read_batches(spark, os.path.join(out, "outcomes"))
    if versions is None:
        return spark.createDataFrame([], "channel_id string, status string")
    return latest_version(versions, ["channel_id"]).select("channel_id", "status")
