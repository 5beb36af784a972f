import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creatorlens.operators import ensemble
from creatorlens.operators.features import FEATURE_ORDER
from creatorlens.plans import explain as jobs
from creatorlens.plans import models
from creatorlens.plans.features import creator_table

COLS = ["model", "class", "tree", "node", "feature", "threshold", "left", "right", "cover", "gain", "log_odds"]


def _tree(nodes):
    rows = []
    for node, spec in nodes.items():
        if len(spec) == 5:
            f, thr, left, right, cover = spec
            rows.append(("match", 1, 0, node, f, thr, left, right, cover, 1.0, None))
        else:
            value, cover = spec
            rows.append(("match", 1, 0, node, None, None, None, None, cover, None, value))
    return ensemble.ensemble_from_pandas(pd.DataFrame(rows, columns=COLS)).trees[("match", 1)][0]


# Match tree 0 of the hand fixture: er <= 0.03 ? (ppw <= 0.5 ? -1 [40] : 0.5 [20]) : 2 [40]
FIXTURE_TREE = {
    0: ("avg_engagement_rate", 0.03, 1, 4, 100), 1: ("posts_per_week", 0.5, 2, 3, 60),
    2: (-1.0, 40), 3: (0.5, 20), 4: (2.0, 40),
}


def _random_tree(rnd, features, depth):
    nodes = {}
    counter = [0]

    def grow(level, cover):
        nid = counter[0]
        counter[0] += 1
        if level == depth or rnd.random() < 0.2:
            nodes[nid] = (round(rnd.uniform(-2, 2), 3), cover)
            return nid
        left_cover = rnd.randint(1, cover - 1) if cover > 1 else 1
        placeholder = nid
        nodes[placeholder] = None
        left = grow(level + 1, left_cover)
        right = grow(level + 1, max(cover - left_cover, 1))
        nodes[placeholder] = (rnd.choice(features), round(rnd.random(), 2), left, right, cover)
        return nid

    grow(0, 1000)
    return _tree(nodes)


def test_additivity_against_scores(spark, sf001):
    attr = jobs.attributions(spark, sf001)
    sums = attr.groupBy("channel_id", "model", "class").agg((F.sum("shap") + F.first("base_value")).alias("total"))
    scores = models.score_creators(spark, sf001)
    match = sums.filter("model = 'match'").join(scores, "channel_id")
    assert match.count() == scores.count()
    err = match.select(F.max(F.abs(F.col("total") - F.col("match_log_odds")))).first()[0]
    assert err < 1e-9
    # ROI: base + attributions = the class's summed leaf values before normalising.
    ens = models.fixed_ensemble(spark, sf001)
    raw = ensemble.raw_scores(models.encoded_creators(spark, sf001), ens, ["channel_id"])
    roi = sums.filter("model = 'roi'").join(raw, "channel_id").select(
        F.max(F.abs(F.col("total") - F.when(F.col("class") == 0, F.col("lo_roi_0"))
                    .when(F.col("class") == 1, F.col("lo_roi_1")).otherwise(F.col("lo_roi_2"))))
    ).first()[0]
    assert roi < 1e-9
    per_creator = attr.groupBy("channel_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_creator) == (4 * len(FEATURE_ORDER), 4 * len(FEATURE_ORDER))


def test_waterfall_ends_at_log_odds(spark, sf001):
    steps = jobs.shap_waterfall(spark, sf001).orderBy("step").collect()
    assert [r["step"] for r in steps] == list(range(1, 13))
    assert steps[-1]["feature"] == "other" and steps[-1]["feature_value"] is None
    top = models.score_creators(spark, sf001).orderBy(F.desc("match_score"), "channel_id").first()
    assert steps[0]["channel_id"] == top["channel_id"]
    assert steps[-1]["cumulative"] == pytest.approx(top["match_log_odds"], abs=1e-9)


@pytest.fixture(scope="module")
def long_attributions(spark, sf0001):
    return jobs.attributions(spark, sf0001).toPandas()


def _ranked(means, top):
    order = sorted(means.items(), key=lambda kv: (-round(kv[1], 12), kv[0]))[:top]
    return [(rank + 1, feature, pytest.approx(value)) for rank, (feature, value) in enumerate(order)]


def _importances(rows):
    """{(model, class): {feature: mean |attribution|}}, class None over all classes."""
    size = rows.assign(size=rows["shap"].abs())
    found = {key: part.groupby("feature")["size"].mean().to_dict() for key, part in size.groupby(["model", "class"])}
    found["roi", None] = size[size["model"] == "roi"].groupby("feature")["size"].mean().to_dict()
    return found


def test_importance_and_insights_equal_plain_means(spark, sf0001, long_attributions):
    want = _importances(long_attributions)
    rows = jobs.shap_importance(spark, sf0001).collect()
    for (model, cls), means in want.items():
        got = sorted((r["rank"], r["feature"], r["mean_abs_shap"]) for r in rows if (r["model"], r["class"]) == (model, cls))
        assert got == _ranked(means, 15)
    assert len(rows) == 15 * len(want)
    for job in (jobs.shap_insights, jobs.shap_analysis_run):
        rows = job(spark, sf0001).collect()
        for key in (("match", 1), ("roi", None)):
            got = sorted((r["rank"], r["feature"], r["mean_abs_shap"]) for r in rows if r["model"] == key[0])
            assert got == _ranked(want[key], 5)
        assert all(r["insight"] for r in rows)


def test_comparison_equals_plain_means(spark, sf0001, long_attributions):
    want = _importances(long_attributions)
    match, roi = want["match", 1], want["roi", None]
    both = {f: (match[f] / max(match.values()) + roi[f] / max(roi.values())) / 2 for f in match}
    rows = jobs.importance_comparison(spark, sf0001).collect()
    assert sorted((r["rank"], r["feature"], r["combined"]) for r in rows) == _ranked(both, 12)
    assert all(r["match_norm"] == pytest.approx(match[r["feature"]] / max(match.values())) for r in rows)


def test_dependence_lists_the_top_features_of_every_creator(spark, sf0001, long_attributions):
    top = [f for _, f, _ in _ranked(_importances(long_attributions)["match", 1], 3)]
    match = long_attributions[(long_attributions["model"] == "match") & long_attributions["feature"].isin(top)]
    want = {(r.channel_id, r.feature): (r.feature_value, pytest.approx(r.shap)) for r in match.itertuples()}
    rows = jobs.shap_dependence(spark, sf0001).collect()
    assert {(r["channel_id"], r["feature"]): (r["feature_value"], r["shap"]) for r in rows} == want and len(rows) == len(want)
