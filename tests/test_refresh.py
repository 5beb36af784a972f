import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import recent_state
from creatorlens.operators.snapshots import recent_videos, current_videos
from creatorlens.plans.features import creator_table
from creatorlens.plans.refresh import REFRESH_COLUMNS, feature_refresh_incremental
from creatorlens.sources.tables import VIDEOS


def _rows(df, *cols):
    """Rows in order; sums of doubles differ in their last digits by the order of their terms."""
    kinds = dict(df.dtypes)
    return sorted(map(repr, df.select(*(F.round(c, 9).alias(c) if kinds[c] == "double" else c for c in cols)).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_equals_full_build(spark, data_root, folder, tmp_path):
    root = os.path.join(data_root, folder)
    want = _rows(creator_table(spark, root), *REFRESH_COLUMNS)
    for _ in range(2):
        assert _rows(feature_refresh_incremental(spark, root, folder=str(tmp_path / "out")), *REFRESH_COLUMNS) == want


def test_state_equals_recent_videos_after_any_batches(spark):
    # Made-up snapshots in random order: some publish times change, vanish or arrive late.
    draw = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(60):
        for collected in draw.sample(range(20), draw.choice([1, 1, 1, 2, 3])):
            day = i % 28 + 1 if draw.random() < 0.9 else draw.randrange(1, 29)
            text = f"2025-01-{day:02d}T00:00:00Z" if draw.random() < 0.95 else None
            rows.append((f"v{i:02d}", f"c{i % 4}", "", "", text, "1", [], "", "hd", collected, i, None, start + dt.timedelta(days=collected)))
    draw.shuffle(rows)
    cols = ("channel_id", "video_id", "published_at", "view_count", "collected_at")
    state, read = None, []
    for at in range(0, len(rows), 25):
        batch = spark.createDataFrame(rows[at:at + 25], VIDEOS)
        seen = spark.createDataFrame(rows[:at + 25], VIDEOS)
        if state is None:
            state = recent_state.recent_state(batch, 5)
        else:
            def history(channels):
                read.append(channels.count())
                return seen.join(channels, "channel_id", "left_semi")
            merged = recent_state.merged_state(state, batch, 5)
            new = recent_state.settled_state(merged, history, 5)
            state = state.join(new.select("channel_id").distinct(), "channel_id", "left_anti").unionByName(new)
        state = spark.createDataFrame(state.collect(), state.schema)
        assert _rows(state, *cols) == _rows(recent_videos(current_videos(seen), 5), *cols)
    assert read


def test_later_snapshots_do_not_read_the_history(spark):
    # Made-up uploads: 40 old videos a channel, then newer ones of one channel.
    def video(i, channel, day):
        return (f"{channel}-{i}", channel, "", "", f"2025-{1 + i // 28:02d}-{1 + i % 28:02d}T00:00:00Z", "1", [], "", "hd", i, 1, 1,
                dt.datetime(2025, 6, day))
    old = spark.createDataFrame([video(i, c, 1) for c in "ab" for i in range(40)], VIDEOS)
    new = spark.createDataFrame([video(i, "a", 2) for i in range(38, 45)], VIDEOS)
    merged = recent_state.merged_state(recent_state.recent_state(old), new)
    assert {r["channel_id"] for r in merged.collect()} == {"a"} and not merged.where("unsure").take(1)
    assert recent_state.settled_state(merged, None).agg(F.sum("view_count")).first()[0] == sum(range(15, 45))
