import os

import pytest

from creatorlens.operators import evaluation as ev
from creatorlens.plans import evaluation as jobs
from tests.oracle import assert_same

P = jobs.SCORED_SET_SQL
CASES = [
    (jobs.confusion_matrix, P + ev.CONFUSION_MATRIX_SELECT, ["model", "actual", "predicted"]),
    (jobs.binary_metrics, P + ev.BINARY_METRICS_SELECT, None),
    (jobs.class_report, P.rstrip() + ev.CLASS_REPORT_SELECT, ["model", "label"]),
    (jobs.roc_curve, P + ev.ROC_CURVE_SELECT, ["point"]),
    (jobs.roc_auc, P + ev.ROC_AUC_SELECT, None),
    (jobs.best_threshold, P + ev.BEST_THRESHOLD_SELECT, None),
    (jobs.pr_curve, P + ev.PR_CURVE_SELECT, ["threshold"]),
    (jobs.average_precision, P + ev.AVERAGE_PRECISION_SELECT, None),
    (jobs.brier_score, P + ev.BRIER_SCORE_SELECT, ["model", "class"]),
    (jobs.ovr_roc, P.rstrip() + ev.OVR_ROC_SELECT, ["class"]),
    (jobs.calibration_bins, P + ev.CALIBRATION_BINS_SELECT, ["model", "class", "bin"]),
    (jobs.score_histogram, P.rstrip() + ev.SCORE_HISTOGRAM_SELECT, ["model", "actual", "prob_class", "bin"]),
    (jobs.metric_grades, P.rstrip() + ev.METRIC_GRADES_SELECT, ["metric"]),
    (jobs.match_eval_by_niche, P.rstrip() + ev.MATCH_EVAL_BY_NICHE_SELECT, ["niche"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), sql, root, key=key, tol=1e-9)


def _pairs(spark, pairs):
    return spark.createDataFrame(
        [(f"c{i}", y, s, int(s >= 0.5)) for i, (y, s) in enumerate(pairs)],
        "channel_id string, match_quality int, match_score double, predicted_match int",
    )


SIX = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


def test_six_pair_curve(spark):
    df = _pairs(spark, SIX)
    assert ev.roc_auc(df).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert ev.average_precision(df).first()["average_precision"] == pytest.approx(0.805556, abs=1e-6)
    assert ev.best_threshold(df).first()["threshold"] == pytest.approx(0.4)
    brier = sum((s - y) ** 2 for y, s in SIX) / 6
    assert brier == pytest.approx(0.191667, abs=1e-6)


def test_published_confusion_matrices(spark):
    """Expanding the two published matrices reproduces the published metrics."""
    rows = []
    for a, row in enumerate([[4, 5], [1, 192]]):
        for p, n in enumerate(row):
            rows += [(a, p)] * n
    df = spark.createDataFrame(rows, "match_quality int, predicted_match int")
    m = ev.binary_metrics(df).first()
    assert (round(m["accuracy"], 6), round(m["precision"], 6), round(m["recall"], 6), round(m["f1"], 6)) == \
        (0.970297, 0.974619, 0.994819, 0.984615)
    rows = []
    for a, row in enumerate([[68, 4, 0], [0, 92, 3], [0, 6, 29]]):
        for p, n in enumerate(row):
            rows += [(a, p, a % 2, a % 2)] * n
    df = spark.createDataFrame(rows, "roi_band int, predicted_roi_band int, match_quality int, predicted_match int")
    rep = {r["label"]: r for r in ev.class_report(df).filter("model = 'roi'").collect()}
    assert round(rep["accuracy"]["f1"], 6) == 0.935644
    assert round(rep["macro"]["f1"], 6) == 0.923703
    assert round(rep["weighted"]["f1"], 6) == 0.935507


def test_running_totals_match_a_global_window(spark):
    """Bucketed running sums equal a plain global window, ties included."""
    import random
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(3000)]
    df = _pairs(spark, pairs).repartition(7)
    got = {r["threshold"]: (r["tpr"], r["fpr"]) for r in ev.roc_curve(df).collect() if r["point"] > 0}
    P = sum(y for y, _ in pairs)
    N = len(pairs) - P
    for t, (tpr, fpr) in got.items():
        assert tpr == pytest.approx(sum(1 for y, s in pairs if y == 1 and s >= t) / P)
        assert fpr == pytest.approx(sum(1 for y, s in pairs if y == 0 and s >= t) / N)
    assert len(got) == len({s for _, s in pairs})


def test_exact_quantiles_match_numpy(spark):
    """Distributed exact quantiles equal NumPy's linear interpolation, with
    ties, NULL values, a NULL group and one group holding most rows."""
    import random
    import numpy as np
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(2000)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [("one", 7.0), (None, 2.0), (None, 4.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in ev.exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("hot", "small", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)))
