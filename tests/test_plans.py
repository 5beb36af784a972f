"""Physical-plan checks: the feature build stays in the JVM, applies the
per-channel limit before its shuffle, and scans only the columns it uses."""

import io
from contextlib import redirect_stdout

from creatorlens.plans import features, serving


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan(spark, sf001):
    plan = _plan(features.creator_table(spark, sf001))
    for python_node in ("MapInPandas", "BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in plan
    assert plan.count("WindowGroupLimit") >= 2  # partial before the exchange, final after
    video_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "view_count" in line]
    assert video_scan and all("description" not in line and "tags" not in line for line in video_scan)


def test_campaigns_rank_before_the_shuffle(spark, sf001):
    """One scoring map, and each task cuts its campaigns' pairs before they are shuffled."""
    plan = _plan(serving.campaign_recommendation_table(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("MapInPandas") == 1 and tree.count("WindowGroupLimit") == 2
    above_scoring = tree[:tree.index("MapInPandas")]
    assert above_scoring.count("Exchange hashpartitioning") <= 1 and "SortMergeJoin" not in above_scoring
