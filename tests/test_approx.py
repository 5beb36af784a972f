import math
import os

import pytest

from creatorlens.operators import collection, evaluation
from creatorlens.plans import approx as jobs
from creatorlens.plans.evaluation import SCORED_SET_SQL, roc_auc
from tests.oracle import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    values = sorted(duck(root, collection.SUBSCRIBER_PROFILE_SQL.split("SELECT count")[0]
                         + "SELECT subscriber_count FROM cur_channels WHERE subscriber_count IS NOT NULL")
                    ["subscriber_count"].tolist())
    m = len(values)
    for r in jobs.approx_subscriber_quantiles(spark, root).collect():
        target = math.ceil(r["p"] * m)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must be an input value"
        assert min(abs(k - target) for k in ranks) <= max(0.001 * m, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_medians_within_rank_error(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    sql = ("WITH" + collection.CURRENT_VIDEOS_CTE + "\nSELECT channel_id, coalesce(view_count, 0)::DOUBLE AS v, "
           "(coalesce(like_count, 0) + coalesce(comment_count, 0)) / (coalesce(view_count, 0) + 1) AS r FROM cur_videos")
    df = duck(root, sql)
    groups = {k: g for k, g in df.groupby("channel_id")}
    for row in jobs.approx_engagement_medians(spark, root).collect():
        g = groups[row["channel_id"]]
        k = len(g)
        assert row["videos"] == k
        for col, val in (("v", row["median_views"]), ("r", row["median_rate"])):
            s = sorted(g[col].tolist())
            target = math.ceil(0.5 * k)
            ranks = [i + 1 for i, v in enumerate(s) if v == pytest.approx(val, rel=1e-12)]
            assert ranks and min(abs(x - target) for x in ranks) <= max(0.01 * k, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = duck(root, "WITH" + collection.CURRENT_CHANNELS_CTE + "," + collection.CURRENT_VIDEOS_CTE + """
        SELECT c.niche, count(DISTINCT c.channel_id) AS channels, count(DISTINCT c.country) AS countries,
               count(DISTINCT v.category_id) AS categories
        FROM cur_channels c LEFT JOIN cur_videos v USING (channel_id) GROUP BY c.niche""")
    want = {r.niche if isinstance(r.niche, str) else None: r for r in exact.itertuples()}
    got = jobs.approx_distinct_countries(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["niche"]]
        assert r["channels"] == w.channels
        assert abs(r["countries"] - w.countries) <= 0.05 * w.countries
        assert abs(r["categories"] - w.categories) <= 0.05 * w.categories


@pytest.mark.parametrize("folder", FOLDERS)
def test_auc_within_half_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = duck(root, SCORED_SET_SQL + evaluation.ROC_AUC_SELECT)["roc_auc"][0]
    got = jobs.approx_roc_auc(spark, root).first()["roc_auc"]
    assert abs(got - exact) <= 0.005 * exact


def test_histogram_auc_on_continuous_scores(spark):
    """On many distinct scores the histogram AUC stays within 0.5% of the
    exact pairwise AUC."""
    import random
    from creatorlens.operators import approx, evaluation as ev
    rnd = random.Random(5)
    rows = []
    for i in range(20000):
        y = 1 if rnd.random() < 0.3 else 0
        s = min(max(rnd.gauss(0.6 if y else 0.4, 0.15), 0.0), 1.0)
        rows.append((f"c{i}", y, s))
    df = spark.createDataFrame(rows, "channel_id string, match_quality int, match_score double").repartition(6)
    exact = ev.roc_auc(df).first()["roc_auc"]
    got = approx.approx_roc_auc(df).first()["roc_auc"]
    assert abs(got - exact) <= 0.005 * exact
