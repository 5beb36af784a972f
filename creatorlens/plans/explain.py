"""Attribution jobs: explain the stored ensemble's predictions per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import ensemble as ens_ops
from creatorlens.operators import explain
from creatorlens.operators.features import FEATURE_ORDER
from creatorlens.plans.features import stored_creators
from creatorlens.operators import encoding
from creatorlens.plans.models import encoded_creators, fixed_ensemble, scored_creators, tree_table
from creatorlens.sources import bundle
from creatorlens.session import materialize, run_folder
from creatorlens.sources import sinks


def attributions(spark: SparkSession, root: str, groups=None, creators: DataFrame | None = None,
                 ens: ens_ops.Ensemble | None = None) -> DataFrame:
    """Long attribution table for every creator (all groups unless given)."""
    full = creators if creators is not None else stored_creators(spark, root)
    encoded = encoded_creators(spark, root, full)
    return explain.attribution_table(encoded, ens or fixed_ensemble(spark, root), list(FEATURE_ORDER), groups)


def _sums(spark: SparkSession, root: str) -> DataFrame:
    """Absolute attributions of all creators, summed where they are computed."""
    return explain.importance_sums(encoded_creators(spark, root, stored_creators(spark, root)), fixed_ensemble(spark, root),
                                   list(FEATURE_ORDER))


def shap_match(spark: SparkSession, root: str) -> DataFrame:
    return attributions(spark, root, groups=[("match", 1)]).select(*explain.ATTRIBUTION_COLUMNS)


def shap_roi(spark: SparkSession, root: str) -> DataFrame:
    return attributions(spark, root, groups=[("roi", 0), ("roi", 1), ("roi", 2)]).select(*explain.ATTRIBUTION_COLUMNS)


def _stored_attributions(spark: SparkSession, root: str) -> DataFrame:
    return materialize(attributions(spark, root), "attributions")


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    return explain.shap_importance(_sums(spark, root))


def shap_dependence(spark: SparkSession, root: str) -> DataFrame:
    attr = _stored_attributions(spark, root)
    return explain.shap_dependence(attr, explain.shap_importance(explain.sums_of(attr)))


def _top_creator(scores: DataFrame) -> DataFrame:
    """The highest match score, ties to the smallest channel_id (a top-1)."""
    return scores.orderBy(F.col("match_score").desc(), F.col("channel_id").asc()).limit(1).select("channel_id")


def shap_waterfall(spark: SparkSession, root: str) -> DataFrame:
    creators = stored_creators(spark, root)
    ens = fixed_ensemble(spark, root)
    top = _top_creator(scored_creators(spark, root, creators, ens=ens))
    chosen = creators.join(top, "channel_id", "left_semi")
    encoded = encoded_creators(spark, root, chosen)
    attr = explain.attribution_table(encoded, ens, list(FEATURE_ORDER), [("match", 1)])
    return explain.shap_waterfall(attr, top).select("channel_id", "step", "feature", "feature_value", "shap", "cumulative")


def importance_comparison(spark: SparkSession, root: str) -> DataFrame:
    return explain.importance_comparison(_sums(spark, root))


def shap_insights(spark: SparkSession, root: str) -> DataFrame:
    return explain.shap_insights(explain.shap_importance(_sums(spark, root)))


def explain_sample(spark: SparkSession, root: str) -> DataFrame:
    return explain.explain_sample(stored_creators(spark, root))


def shap_analysis_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Explain every creator under both models; write the long attribution
    table, importance, dependence, waterfall and insights tables; return the
    five most influential features per model with an insight each."""
    path = out_dir or run_folder(spark, "shap_analysis")
    creators = stored_creators(spark, root)
    # The ensemble is explained from its saved bundle, as any later run would.
    bundle_path = f"{path}/bundle"
    bundle.save_bundle(tree_table(spark, root), list(FEATURE_ORDER), encoding.vocabulary(creators), bundle_path)
    trees, features, vocab = bundle.load_bundle(spark, bundle_path)
    ens = ens_ops.collect_ensemble(trees)
    encoded = encoding.numeric_features(encoding.encode(creators, vocab), tuple(features))
    attr = explain.attribution_table(encoded, ens, features)
    sinks.write_parquet(attr, f"{path}/attributions", partition_by=["model", "class"])
    attr = spark.read.parquet(f"{path}/attributions")
    importance = explain.shap_importance(explain.sums_of(attr))
    sinks.write_parquet(importance, f"{path}/importance")
    importance = spark.read.parquet(f"{path}/importance")
    sinks.write_parquet(explain.shap_dependence(attr, importance), f"{path}/dependence")
    top = _top_creator(scored_creators(spark, root, creators, ens=ens))
    sinks.write_parquet(explain.shap_waterfall(attr, top), f"{path}/waterfall")
    insights = explain.shap_insights(importance)
    sinks.write_parquet(insights, f"{path}/insights")
    return spark.read.parquet(f"{path}/insights").select("model", "rank", "feature", "mean_abs_shap", "insight")
