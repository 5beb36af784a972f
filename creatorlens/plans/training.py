"""Training jobs for the match and ROI models, and jobs that use them.

A trained model is stored as a bundle (tree table, feature order,
vocabulary) with its held-out predictions and round-search curve, in a
folder keyed by the input tables and the boosting settings.  Later jobs over
the same inputs (scoring, attributions, reports) load that bundle instead of
training again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import encoding, ensemble, evaluation, explain, training
from creatorlens.operators.features import FEATURE_ORDER
from creatorlens.plans.features import stored_creators
from creatorlens.plans.models import fixed_ensemble, tree_table
from creatorlens.session import checkpoint_root, input_version, materialize, run_folder, ship_package
from creatorlens.sources import bundle, sinks
from creatorlens.sources.tables import table_path

#: Part of the key of stored models; changes with the way they are fitted.
LEARNER = "overlapping histogram boosting"
MODEL_LABELS = {"match": ("match_quality", [1]), "roi": ("roi_band", [0, 1, 2])}


@dataclass
class Trained:
    kind: str
    folder: str
    rounds: int


def _fingerprint(spark: SparkSession, root: str, params: training.BoostingParams, balanced: bool) -> str:
    tables = input_version(spark, [table_path(root, name) for name in ("channels", "videos")])
    parts = [LEARNER, tables, json.dumps(dataclasses.asdict(params), sort_keys=True), str(balanced)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _encoded(creators: DataFrame, vocab: DataFrame) -> DataFrame:
    return encoding.numeric_features(encoding.encode(creators, vocab))


def train(spark: SparkSession, root: str, kind: str, params: training.BoostingParams | None = None,
          balanced: bool = False) -> Trained:
    """Train (or load the stored result of training) one model."""
    # Only the AUC of the first rounds is too erratic to count patience from the start.
    params = params or training.BoostingParams(warmup=50 if kind == "match" else 0)
    models = os.path.join(checkpoint_root(spark), "creatorlens", "trained", _fingerprint(spark, root, params, balanced), kind)
    done = _completed_attempt(spark, models)
    if done is not None:
        return done
    # Each attempt writes into a folder of its own; a completed attempt is
    # marked by its meta record, written last.
    folder = os.path.join(models, f"attempt={uuid.uuid4().hex}")
    started = dt.datetime.now(dt.timezone.utc)
    label, classes = MODEL_LABELS[kind]
    creators = stored_creators(spark, root)
    vocab = materialize(encoding.vocabulary(creators), "vocabulary")
    encoded = _encoded(creators, vocab)
    split = materialize(training.stratified_split(creators, label, params.seed), "split")
    folds = training.cv_folds(split, label, params.folds, params.seed)
    weight_col = None
    weights = None
    if kind == "match" or balanced:
        weights = training.class_weights(creators).filter(F.col("model") == kind).select(
            F.col("class").alias("_label"), F.col("weight").alias("_w")
        )
        weight_col = "_w"
    data = encoded.withColumn("_label", F.col(label).cast("int")).join(folds.select("channel_id", "fold"), "channel_id")
    if weights is not None:
        data = data.join(F.broadcast(weights), "_label")
    data = materialize(data, "cv_data")
    features = list(FEATURE_ORDER)
    with training.grow_ensembles(data, features, classes, params, weight_col) as ensembles:
        rounds, curve = training.choose_rounds(data, features, classes, params, folder, weight_col, ensembles)
        trees = materialize(training.fit_final(data, features, classes, rounds, params, weight_col, ensembles), "trees")
    ens = ensemble.collect_ensemble(trees)
    test = encoded.join(split.filter(F.col("split") == "test").select("channel_id"), "channel_id", "left_semi")
    preds = ensemble.score_frame(test, ens, ["channel_id", label])
    sinks.write_parquet(preds, os.path.join(folder, "test_predictions"))
    spark.createDataFrame(curve.assign(best=curve["best"].astype(bool))).write.parquet(
        os.path.join(folder, "curve")
    )
    sinks.write_parquet(ensemble.gain_importance(trees, FEATURE_ORDER), os.path.join(folder, "gain_importance"))
    bundle.save_bundle(trees, list(FEATURE_ORDER), vocab, os.path.join(folder, "bundle"))
    _write_report(spark, kind, folder, params, rounds, split, started)
    spark.createDataFrame([(rounds, folder)], "rounds int, folder string").write.json(os.path.join(folder, "meta"))
    return Trained(kind, folder, rounds)


def _completed_attempt(spark: SparkSession, models: str) -> Trained | None:
    """A completed training attempt below ``models``, if any."""
    try:
        meta = spark.read.json(os.path.join(models, "*", "meta")).orderBy("folder").first()
    except Exception:
        return None
    if meta is None or not bundle.bundle_exists(spark, os.path.join(meta["folder"], "bundle")):
        return None
    kind = os.path.basename(models)
    return Trained(kind, meta["folder"], int(meta["rounds"]))


def _write_report(spark, kind, folder, params, rounds, split, started):
    preds = spark.read.parquet(os.path.join(folder, "test_predictions"))
    sizes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if kind == "match":
        scored = preds.withColumnRenamed("match_score", "match_score")
        metrics = evaluation.binary_metrics(scored).first().asDict()
        metrics["roc_auc"] = evaluation.roc_auc(scored).first()["roc_auc"]
        metrics["average_precision"] = evaluation.average_precision(scored).first()["average_precision"]
        metrics["brier"] = evaluation.brier_score(scored.withColumn("roi_probs", F.array(F.lit(1.0)))
                                                  .withColumn("roi_band", F.lit(0))).filter("model = 'match'").first()["brier"]
        per_class = {}
    else:
        scored = preds.withColumn("match_quality", F.lit(0)).withColumn("predicted_match", F.lit(0))
        report = evaluation.class_report(scored).filter(F.col("model") == "roi").collect()
        per_class = {r["label"]: {k: r[k] for k in ("precision", "recall", "f1", "support")} for r in report}
        metrics = {"macro_auc": [r for r in evaluation.ovr_roc(scored).collect() if r["class"] is None][0]["roc_auc"]}
    document = {
        "model": kind,
        "run": {"started_at": started.isoformat(), "finished_at": dt.datetime.now(dt.timezone.utc).isoformat()},
        "sizes": {"train": sizes.get("train", 0), "test": sizes.get("test", 0), "features": len(FEATURE_ORDER)},
        "parameters": dict(dataclasses.asdict(params), rounds=rounds),
        "metrics": metrics,
        "per_class": per_class,
    }
    sinks.write_document(spark, document, os.path.join(folder, "report"))


def load_trained_ensemble(spark: SparkSession, trained: Trained) -> tuple[ensemble.Ensemble, DataFrame]:
    trees, _, vocab = bundle.load_bundle(spark, os.path.join(trained.folder, "bundle"))
    return ensemble.collect_ensemble(trees), vocab


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return training.class_weights(stored_creators(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return training.stratified_split(stored_creators(spark, root), "match_quality")


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    split = materialize(training.stratified_split(stored_creators(spark, root), "match_quality"), "split")
    return training.cv_folds(split, "match_quality")


def match_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows of the trained match model: label, score, prediction."""
    t = train(spark, root, "match")
    preds = spark.read.parquet(os.path.join(t.folder, "test_predictions"))
    return preds.select("channel_id", "match_quality", "match_score", F.col("predicted_match").alias("predicted"))


def roi_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows of the trained three-class ROI model."""
    t = train(spark, root, "roi")
    preds = spark.read.parquet(os.path.join(t.folder, "test_predictions"))
    return preds.select("channel_id", "roi_band", "roi_probs", "predicted_roi_band")


def match_cv_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Mean held-out ROC AUC per boosting round and the chosen round."""
    t = train(spark, root, "match")
    return spark.read.parquet(os.path.join(t.folder, "curve")).select(
        F.col("round").cast("int"), F.col("metric").alias("mean_roc_auc"), F.col("best")
    )


def roi_cv_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Mean held-out multi-class log loss per boosting round and the chosen round."""
    t = train(spark, root, "roi")
    return spark.read.parquet(os.path.join(t.folder, "curve")).select(
        F.col("round").cast("int"), F.col("metric").alias("mean_log_loss"), F.col("best")
    )


def _trained_pair(spark, root):
    """Both models, trained side by side: their jobs are short and leave cores idle."""
    ship_package(spark)
    stored_creators(spark, root)
    with ThreadPoolExecutor(2) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(train), spark, root, kind) for kind in ("match", "roi")]
        match, roi = (job.result() for job in started)
    match_ens, vocab = load_trained_ensemble(spark, match)
    roi_ens, _ = load_trained_ensemble(spark, roi)
    return ensemble.Ensemble({**match_ens.trees, **roi_ens.trees}), vocab


def trained_creator_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every creator scored by the freshly trained match and ROI models."""
    ens, vocab = _trained_pair(spark, root)
    encoded = _encoded(stored_creators(spark, root), vocab)
    return ensemble.score_frame(encoded, ens).select("channel_id", "match_score", "roi_probs", "predicted_roi_band")


def trained_model_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Tree Shapley attributions of the trained models: the most influential
    features per model (mean |attribution|), with a neutral insight each."""
    ens, vocab = _trained_pair(spark, root)
    encoded = _encoded(stored_creators(spark, root), vocab)
    attr = explain.attribution_table(encoded, ens, list(FEATURE_ORDER))
    return explain.shap_insights(explain.shap_importance(explain.sums_of(attr)))


def model_bundle_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the stored ensemble with feature order and vocabulary, load the
    saved bundle back and score every creator with the loaded copy."""
    path = out_dir or run_folder(spark, "bundle")
    creators = stored_creators(spark, root)
    bundle.save_bundle(tree_table(spark, root), list(FEATURE_ORDER), encoding.vocabulary(creators), path)
    trees, features, vocab = bundle.load_bundle(spark, path)
    ens = ensemble.collect_ensemble(trees)
    encoded = encoding.numeric_features(encoding.encode(creators, vocab), tuple(features))
    return ensemble.score_frame(encoded, ens).select("channel_id", "match_score", "predicted_roi_band")
