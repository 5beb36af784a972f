import json

import pytest

from creatorlens.plans.features import creator_table
from creatorlens.sources import sinks
from creatorlens.sources.tables import read_table


def test_csv_sink_round_trip(spark, sf001, tmp_path):
    """Tables written as CSV read back with the same values; array columns
    travel as JSON text."""
    creators = creator_table(spark, sf001)
    path = sinks.write_csv(creators, str(tmp_path / "creators"))
    back = sinks.read_csv(spark, path, creators.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, creators.collect()))
    videos = read_table(spark, sf001, "videos").select("video_id", "tags").limit(50)
    vpath = sinks.write_csv(videos, str(tmp_path / "videos"))
    got = {r["video_id"]: r["tags"] for r in spark.read.option("header", True).option("escape", "\"").csv(vpath).collect()}
    for r in videos.collect():
        assert (json.loads(got[r["video_id"]]) if got[r["video_id"]] is not None else None) == r["tags"]


def test_report_document(spark, tmp_path):
    path = sinks.write_document(spark, {"model": "match", "sizes": {"train": 8, "test": 2}}, str(tmp_path / "report"))
    doc = json.loads(spark.read.text(path).first()[0])
    assert doc["sizes"]["test"] == 2
