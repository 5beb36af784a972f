import json
import os
import statistics

from pyspark.sql import functions as F

from creatorlens.operators.recommend import campaign_pairs
from creatorlens.plans.market import market_campaigns
from creatorlens.sources.tables import read_table


def _plain_rates(spark, root, ids):
    """Mean engagement rate per channel over its 30 latest videos, read from the landed JSON."""
    videos = {}
    for row in sorted(read_table(spark, root, "video_payloads").collect(), key=lambda r: (r["fetched_at"], r["fetch_id"])):
        for item in json.loads(row["body"]).get("items", []) if row["channel_id"] in ids else []:
            counts = item.get("statistics", {})
            likes, comments, views = (int(counts.get(f"{k}Count", 0)) for k in ("like", "comment", "view"))
            published = item.get("snippet", {}).get("publishedAt", "")
            videos[item["id"]] = (row["channel_id"], published, (likes + comments) / (views + 1))
    found = {}
    for video, (channel, published, rate) in videos.items():
        found.setdefault(channel, []).append((published, video, rate))
    return {c: statistics.fmean(r for *_, r in rows) for c, rows in found.items() if len(rows) <= 30}


def test_seed_files_and_responses_become_ranked_creators(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    landed = [r[0] for r in read_table(spark, root, "channel_payloads").where("http_status = 200").select(
        F.explode(F.from_json("body", "items array<struct<id string>>")["items"]["id"])).distinct().collect()]
    # Made-up seed files that name every landed channel and one that was never found.
    for n, topic in enumerate(("Finance", "health", "vlogs", "education")):
        lines = "\n".join([f"{c},x" for c in sorted(landed)[n::4]] + ["UCnever,y"] * (n == 0))
        os.makedirs(tmp_path / "seeds", exist_ok=True)
        (tmp_path / "seeds" / f"{topic}.csv").write_text(f"channelid,title\n{lines}\n")
    runs = []
    for run in "ab":
        out = str(tmp_path / run)
        runs.append(sorted(map(tuple, market_campaigns(spark, root, str(tmp_path / "seeds"), out).collect())))
    assert runs[0] == runs[1] and runs[0]
    assert [r["channel_id"] for r in spark.read.parquet(f"{out}/not_found").collect()] == ["UCnever"]

    creators = spark.read.parquet(f"{out}/creators")
    rates = _plain_rates(spark, root, set(landed))
    stored = {r["channel_id"]: r["avg_engagement_rate"] for r in creators.collect()}
    assert set(stored) == set(landed) and rates
    assert all(abs(stored[c] - rate) < 1e-9 for c, rate in rates.items())

    campaigns = read_table(spark, root, "campaigns")
    fits = {(r["campaign_id"], r["channel_id"]) for r in campaign_pairs(creators.where("country <> 'Unknown'"), campaigns).collect()}
    wanted = {r["campaign_id"]: r["top_n"] for r in campaigns.collect()}
    for campaign in wanted:
        rows = [r for r in runs[0] if r[0] == campaign]
        assert [r[1] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= wanted[campaign] and all((campaign, r[2]) in fits for r in rows)
        assert [(-r[4], r[2]) for r in rows] == sorted((-r[4], r[2]) for r in rows)
