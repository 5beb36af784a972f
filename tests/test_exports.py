import csv
import datetime as dt
import glob
import json

import pytest

from creatorlens.plans.exports import creator_csv_export
from creatorlens.plans.features import creator_table
from creatorlens.operators.snapshots import latest_per_key
from creatorlens.sources import sinks
from creatorlens.sources.exports import current_export, read_export, write_export
from creatorlens.sources.tables import VIDEOS, read_table

# Made-up texts that CSV readers and writers are known to change.
TEXTS = ["", None, " a ", "a\rb", "a\r\nb", "a\nb", '"', 'a"b', "a,b", "\\", 'a\\"b', "\\n", "#x", "\ufeffq", "é😀", "\t", '"a"',
         "null", "\r", "\n", "a\\", "x\x00y", "\u2028", "\\N", "NaN"]
SCHEMA = "n long, text string, number double, at timestamp, tags array<string>"


def _rows():
    rows = [(i, t, 0.1 + i / 3, dt.datetime(2024, 1, 1, 0, 0, 0, 123456 + i), [t, "", None]) for i, t in enumerate(TEXTS)]
    return rows + [(None,) * 5, (99, "", float("-inf"), None, []), (2**62 + 1, "x", 5e-324, None, None)]


def test_values_come_back_unchanged(spark, tmp_path):
    table = spark.createDataFrame(_rows(), SCHEMA)
    path = sinks.write_csv(table.repartition(3), str(tmp_path / "csv"), rows_per_file=4)
    assert sorted(map(repr, sinks.read_csv(spark, path, table.schema).collect())) == sorted(map(repr, table.collect()))


def test_other_readers_get_the_same_texts(spark, tmp_path):
    table = spark.createDataFrame(_rows(), SCHEMA).where("n < 99 and text not like '%\\0%'")
    path = sinks.write_csv(table, str(tmp_path / "csv"))
    found = {}
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                found[int(row["n"])] = (row["text"], json.loads(row["tags"]), float(row["number"]))
    assert found == {r["n"]: (r["text"] or "", r["tags"], r["number"]) for r in table.collect()}


def test_an_export_replaces_the_earlier_one_as_a_whole(spark, tmp_path):
    folder, schema = str(tmp_path / "out"), "n long, s string"
    with pytest.raises(FileNotFoundError):
        read_export(spark, folder, "a", schema)
    old, new = (spark.createDataFrame(rows, schema) for rows in ([(1, "x"), (2, "y")], [(3, "z")]))
    write_export(spark, folder, {"a": old, "b": old})
    # A job that was stopped after its first table.
    sinks.write_csv(new, f"{folder}/export=000002/a")
    assert current_export(spark, folder).endswith("export=000001")
    assert read_export(spark, folder, "a", old.schema).count() == 2
    write_export(spark, folder, {"a": new, "b": new})
    assert [read_export(spark, folder, name, old.schema).collect() for name in "ab"] == [new.collect()] * 2


def test_creator_export_keeps_all_three_tables(spark, sf001, tmp_path):
    folder = str(tmp_path / "out")
    for _ in range(2):
        creators = creator_csv_export(spark, sf001, folder)
    assert sorted(map(tuple, creators.collect())) == sorted(map(tuple, creator_table(spark, sf001).collect()))
    videos = latest_per_key(read_table(spark, sf001, "videos"), "video_id")
    back = read_export(spark, folder, "videos", VIDEOS)
    assert back.columns == videos.columns and back.count() == videos.count()
    assert back.exceptAll(videos).count() == 0
