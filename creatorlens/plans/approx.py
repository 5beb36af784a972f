"""Approximate aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import approx
from creatorlens.plans.evaluation import scored_set
from creatorlens.sources.tables import read_table


def approx_subscriber_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_subscriber_quantiles(read_table(spark, root, "channels"))


def approx_engagement_medians(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_engagement_medians(read_table(spark, root, "videos"))


def approx_distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_countries(read_table(spark, root, "channels"), read_table(spark, root, "videos"))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_roc_auc(scored_set(spark, root))
