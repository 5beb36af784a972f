import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import features
from creatorlens.sources.tables import CHANNELS, VIDEOS
from creatorlens.streaming.videos import STREAM_FEATURE_COLUMNS, video_feature_stream


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_video_stream_equals_batch_features(spark, tmp_path):
    landing, ckpt, out = (str(tmp_path / x) for x in ("landing", "ckpt", "out"))
    t0 = dt.datetime(2025, 1, 1)
    channels = spark.createDataFrame(
        [("c1", "A", "", "", "US", "", 1000, 1, 1, False, "", t0, "finance"),
         ("c2", "B", "", "", "US", "", 50, 1, 1, False, "", t0, "health")], CHANNELS)
    def video(vid, ch, day, views, seen):
        return (vid, ch, "", "", f"2025-01-{day:02d}T00:00:00Z", "1", [], "", "hd", views, 1, 0, t0 + dt.timedelta(days=seen))
    batches = [
        [video("v1", "c1", 1, 100, 1), video("v2", "c1", 3, 10, 1)],
        [video("v1", "c1", 1, 300, 5), video("v3", "c2", 2, 7, 1), video("zz", "c9", 2, 7, 1)],
        # A late, older snapshot of v1 and an exact repeat of v3.
        [video("v1", "c1", 1, 200, 3), video("v3", "c2", 2, 7, 1)],
    ]
    for rows in batches:
        _land(spark, rows, VIDEOS, landing)
    got = video_feature_stream(spark, landing, channels, ckpt, out)
    all_rows = spark.createDataFrame([r for b in batches for r in b], VIDEOS)
    want = features.engagement_features(channels, all_rows).select(*STREAM_FEATURE_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # A restart with nothing new changes nothing.
    again = video_feature_stream(spark, landing, channels, ckpt, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
