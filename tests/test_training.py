import os
import threading

import numpy as np
import pandas as pd
import pytest

from creatorlens.operators import ensemble
from creatorlens.plans import models
from creatorlens.plans import training as jobs


def test_folds_are_balanced(spark, sf001):
    folds = jobs.cv_folds(spark, sf001).toPandas()
    for _, g in folds.groupby("match_quality"):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1


def test_class_weights(spark, sf001):
    w = {(r["model"], r["class"]): r for r in jobs.class_weights(spark, sf001).collect()}
    n0, n1 = w[("match", 0)]["rows"], w[("match", 1)]["rows"]
    assert w[("match", 1)]["weight"] == pytest.approx(n0 / n1) and w[("match", 0)]["weight"] == 1.0
    n = sum(r["rows"] for k, r in w.items() if k[0] == "roi")
    for (model, c), r in w.items():
        if model == "roi":
            assert r["weight"] == pytest.approx(n / (3 * r["rows"]))


def test_both_models_train_side_by_side(spark, sf0001, monkeypatch):
    meeting = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(jobs, "train", lambda spark, root, kind: meeting.wait() * 0 or kind)
    monkeypatch.setattr(jobs, "load_trained_ensemble", lambda spark, kind: (ensemble.Ensemble({(kind, 1): []}), kind))
    found, vocab = jobs._trained_pair(spark, sf0001)
    assert set(found.trees) == {("match", 1), ("roi", 1)} and vocab == "match"
