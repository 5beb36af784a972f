import os

import numpy as np
import pandas as pd
import pytest

from creatorlens.operators import ensemble
from creatorlens.plans import models as jobs
from creatorlens.plans.features import creator_table
from tests.oracle import assert_same

CASES = [
    (jobs.score_creators, jobs.SCORE_CREATORS_SQL, ["channel_id"]),
    (jobs.gain_importance, jobs.GAIN_IMPORTANCE_SQL, ["model", "feature"]),
    (jobs.encode_features, jobs.ENCODE_FEATURES_SQL, ["column", "value"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), sql, root, key=key, tol=1e-9)


def _fixture_ensemble():
    """A small invented ensemble: match trees 0-2 and one tree per ROI class."""
    rows = []

    def tree(model, cls, t, nodes):
        for node, spec in nodes.items():
            if isinstance(spec, tuple) and len(spec) == 4:
                f, thr, left, right = spec
                rows.append((model, cls, t, node, f, thr, left, right, 0, 1.0, None))
            else:
                rows.append((model, cls, t, node, None, None, None, None, 0, None, spec))

    tree("match", 1, 0, {0: ("avg_engagement_rate", 0.03, 1, 4), 1: ("posts_per_week", 0.5, 2, 3),
                         2: -1.0, 3: 0.5, 4: 2.0})
    tree("match", 1, 1, {0: ("subscriber_view_ratio", 0.1, 1, 2), 1: -0.6, 2: 0.2})
    tree("roi", 0, 0, {0: ("subscriber_view_ratio", 0.15, 1, 2), 1: 2.0, 2: -1.5})
    tree("roi", 1, 0, {0: ("view_consistency", 0.7, 1, 2), 1: -0.2, 2: 0.6})
    tree("roi", 2, 0, {0: ("subscriber_view_ratio", 0.4, 1, 2), 1: -2.0, 2: 1.8})
    cols = ["model", "class", "tree", "node", "feature", "threshold", "left", "right", "cover", "gain", "log_odds"]
    return ensemble.ensemble_from_pandas(pd.DataFrame(rows, columns=cols))


def test_scoring_by_hand(spark):
    ens = _fixture_ensemble()
    frame = spark.createDataFrame(
        [("a", 0.06, 1.5, 0.6, 0.67), ("b", 0.005, 0.0, 0.000999, 1.0), ("c", 0.03, 0.5, 0.1, 0.7)],
        "channel_id string, avg_engagement_rate double, posts_per_week double, "
        "subscriber_view_ratio double, view_consistency double",
    )
    got = {r["channel_id"]: r for r in ensemble.score_frame(frame, ens).collect()}
    # a: 2.0 + 0.2; b: -1.0 - 0.6; c: thresholds are inclusive, so -1.0 - 0.6
    assert got["a"]["match_log_odds"] == pytest.approx(2.2)
    assert got["b"]["match_log_odds"] == pytest.approx(-1.6)
    assert got["c"]["match_log_odds"] == pytest.approx(-1.6)
    assert got["a"]["predicted_match"] == 1 and got["b"]["predicted_match"] == 0
    sig = lambda v: 1 / (1 + np.exp(-v))
    q = np.array([sig(-1.5), sig(-0.2), sig(1.8)])
    assert got["a"]["roi_probs"] == pytest.approx(list(q / q.sum()))
    assert got["a"]["predicted_roi_band"] == 2
    for r in got.values():
        assert sum(r["roi_probs"]) == pytest.approx(1.0, abs=1e-12)


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    a = jobs.score_creators(spark, sf001).toPandas().sort_values("channel_id").reset_index(drop=True)
    creators = creator_table(spark, sf001).repartition(13)
    b = jobs.scored_creators(spark, sf001, creators).select(*ensemble.SCORE_COLUMNS).toPandas()
    b = b.sort_values("channel_id").reset_index(drop=True)
    assert np.allclose(a["match_log_odds"], b["match_log_odds"], atol=0, rtol=1e-12)
    assert (a["predicted_roi_band"] == b["predicted_roi_band"]).all()


def test_bundle_roundtrip_keeps_scores(spark, sf001):
    from creatorlens.plans import training as training_jobs
    a = jobs.score_creators(spark, sf001).select("channel_id", "match_score", "predicted_roi_band")
    b = training_jobs.model_bundle_roundtrip(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
