"""Evaluation jobs: metrics of the stored ensemble against the rule labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import evaluation
from creatorlens.plans.features import stored_creators
from creatorlens.plans.models import SCORED_CREATORS_CTE_SQL, scored_creators
from creatorlens.session import materialize_versioned, run_folder
from creatorlens.sources.tables import table_path
from creatorlens.sources import sinks


def scored_set(spark: SparkSession, root: str) -> DataFrame:
    """Every creator with its labels, niche and the ensemble's predictions,
    materialised once per version of the inputs: metric jobs read it
    several times."""
    def build():
        full = stored_creators(spark, root)
        creators = full.withColumn("niche_text", F.col("niche"))
        keep = ["channel_id", "niche_text", "match_quality", "roi_band"]
        return scored_creators(spark, root, creators, keep=keep).withColumnRenamed("niche_text", "niche")

    inputs = [table_path(root, t) for t in ("channels", "videos", "tree_nodes")]
    return materialize_versioned(spark, build, "scored_creators", inputs)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts per model and (actual, predicted) class, zero cells included, with percent of rows."""
    return evaluation.confusion_matrix(scored_set(spark, root))

def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the match predictions at 0.5."""
    return evaluation.binary_metrics(scored_set(spark, root))

def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, both models."""
    return evaluation.class_report(scored_set(spark, root))

def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates of the match score at every distinct threshold."""
    return evaluation.roc_curve(scored_set(spark, root))

def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the match score."""
    return evaluation.roc_auc(scored_set(spark, root))

def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The match-score threshold with the largest tpr - fpr (display only)."""
    return evaluation.best_threshold(scored_set(spark, root))

def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the match score at every distinct threshold."""
    return evaluation.pr_curve(scored_set(spark, root))

def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-sum average precision and the positive-rate baseline."""
    return evaluation.average_precision(scored_set(spark, root))

def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared probability error: match, each ROI class and their mean."""
    return evaluation.brier_score(scored_set(spark, root))

def ovr_roc(spark: SparkSession, root: str) -> DataFrame:
    """One-versus-rest ROC AUC per ROI class and their unweighted mean."""
    return evaluation.ovr_roc(scored_set(spark, root))

def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted probability against observed positive share per bin."""
    return evaluation.calibration_bins(scored_set(spark, root))

def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width bin counts of predicted probabilities per actual class."""
    return evaluation.score_histogram(scored_set(spark, root))

def metric_grades(spark: SparkSession, root: str) -> DataFrame:
    """Headline metrics graded EXCELLENT, GOOD, FAIR or POOR."""
    return evaluation.metric_grades(scored_set(spark, root))

def match_eval_by_niche(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, accuracy and ROC AUC of the match score per niche."""
    return evaluation.match_eval_by_niche(scored_set(spark, root))



REPORT_COLUMNS = (
    "rows bigint, features int, match_roc_auc double, match_average_precision double, match_accuracy double, "
    "match_brier double, roi_accuracy double, roi_macro_f1 double, roi_weighted_f1 double, "
    "roi_mean_brier double, roi_macro_auc double, created_at timestamp"
)


def model_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One evaluation report per run: headline metrics of both models and run
    metadata, written as one nested JSON document and returned as one row."""
    metrics = _report_metrics(scored_set(spark, root))
    created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = dict(metrics, features=24, created_at=created)
    document = {
        "run": {"created_at": created.isoformat() + "Z", "tables": root},
        "sizes": {"rows": metrics["rows"], "features": 24},
        "parameters": {"threshold": 0.5, "curve_buckets": evaluation.CURVE_BUCKETS},
        "match": {k[len("match_"):]: v for k, v in metrics.items() if k.startswith("match_")},
        "roi": {k[len("roi_"):]: v for k, v in metrics.items() if k.startswith("roi_")},
    }
    sinks.write_document(spark, document, out_dir or run_folder(spark, "model_report"))
    order = [c.split(" ")[0] for c in REPORT_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in order)], REPORT_COLUMNS)


def _report_metrics(scored: DataFrame) -> dict:
    """The headline metrics as Python scalars (a handful of one-row results)."""
    auc = evaluation.roc_auc(scored).first()["roc_auc"]
    ap = evaluation.average_precision(scored).first()["average_precision"]
    acc = evaluation.binary_metrics(scored).first()["accuracy"]
    brier = {(r["model"], r["class"]): r["brier"] for r in evaluation.brier_score(scored).collect()}
    report = {(r["model"], r["label"]): r["f1"] for r in evaluation.class_report(scored).collect()}
    ovr = {r["class"]: r["roc_auc"] for r in evaluation.ovr_roc(scored).collect()}
    return {
        "rows": scored.count(),
        "match_roc_auc": auc,
        "match_average_precision": ap,
        "match_accuracy": acc,
        "match_brier": brier.get(("match", 1)),
        "roi_accuracy": report.get(("roi", "accuracy")),
        "roi_macro_f1": report.get(("roi", "macro")),
        "roi_weighted_f1": report.get(("roi", "weighted")),
        "roi_mean_brier": brier.get(("roi", None)),
        "roi_macro_auc": ovr.get(None),
    }


# DuckDB prefix defining `scored`, `preds`, `roi_long` and `match_counts`.
SCORED_SET_SQL = SCORED_CREATORS_CTE_SQL.rstrip() + "," + evaluation.SCORED_SET_CTE + "\n"
