import os

import pytest
from creatorlens.operators.features import CREATOR_FEATURES_CTE
from creatorlens.plans import catalog as jobs
_CREATORS = "WITH" + CREATOR_FEATURES_CTE + "\n"


def test_seed_folder_reader(spark, tmp_path):
    """Seed CSV files round-trip into the same catalog as the stored rows."""
    # Made-up seed lists for the test: two topics, a repeated channel across
    # topics, an empty country, a '.0' count and a comma inside a title.
    (tmp_path / "Finance.csv").write_text(
        "channelId,title,country,publishedAt,subscriberCount,viewCount,videoCount\r\n"
        "UC1,\" Money Talk \",US,2020-01-01T00:00:00Z,12000.0,100,5\r\n"
        "UC2,\"Saver, Daily\",,2021-05-05T10:00:00.123456Z,N/A,,7\r\n"
    )
    (tmp_path / "vlogs.csv").write_text(
        "channelId,title,country,publishedAt,subscriberCount,viewCount,videoCount\r\n"
        "UC1,Other,GB,bad,1,1,1\r\n"
        "UC3,Life,NA,2019-02-30T00:00:00Z,3000,30,3\r\n"
    )
    # A third made-up topic with another column order and no view count.
    (tmp_path / "Gaming.csv").write_text(
        "title,channelId,subscriberCount,country,publishedAt,videoCount\r\n"
        "Play,UC4,2000,DE,2022-01-01T00:00:00Z,9\r\n"
    )
    (tmp_path / "notes.txt").write_text("not a seed file")
    got = {r["channel_id"]: r for r in jobs.seed_folder_catalog(spark, str(tmp_path)).collect()}
    assert sorted(got) == ["UC1", "UC2", "UC3", "UC4"]
    assert got["UC4"]["title"] == "Play" and got["UC4"]["subscriber_count"] == 2000
    assert got["UC4"]["view_count"] is None and got["UC4"]["niche"] == "gaming"
    assert got["UC1"]["title"] == " Money Talk " and got["UC1"]["source_file"] == "Finance"
    assert got["UC1"]["subscriber_count"] == 12000 and got["UC1"]["niche"] == "finance"
    assert got["UC2"]["country"] is None and got["UC2"]["subscriber_count"] is None
    assert got["UC2"]["title"] == "Saver, Daily"
    assert got["UC3"]["country"] == "NA" and got["UC3"]["published_at"] is None
    assert got["UC3"]["niche"] == "lifestyle"


def test_seed_files_of_several_deliveries(spark, tmp_path):
    """Made-up deliveries with odd headers, quoting and broken records."""
    for delivery in ("a b", "c"):
        (tmp_path / "seeds" / delivery).mkdir(parents=True)
    first, second = (tmp_path / "seeds" / d for d in ("a b", "c"))
    (first / "crypto.csv").write_bytes(
        '\ufeff Channel_ID ,title,extra\r\n\r\nUC1,"two\r\nlines, ""quoted""",x\r\n,no id,x\r\nUC2'.encode())
    (second / "crypto.csv").write_bytes(b"channelid,title\nUC1,later\nUC3,one\rtwo\n")
    (second / "Finance.csv").write_text("channelid,title\nUC4,four\nUC5,five,6\n")
    (second / "empty.csv").write_text("\n")
    (second / "none.csv").write_text("title\nx\n")
    out = str(tmp_path / "out")
    got = {r["channel_id"]: r["title"] for r in jobs.seed_folder_catalog(spark, str(tmp_path / "seeds"), out).collect()}
    assert got == {"UC1": 'two\r\nlines, "quoted"', "UC2": None, "UC3": "one\rtwo"}
    skipped = {os.path.basename(r["path"]): r["skipped"] for r in spark.read.parquet(f"{out}/skipped_files").collect()}
    assert skipped == {"Finance.csv": "more values than columns", "empty.csv": "empty", "none.csv": "no id column"}
