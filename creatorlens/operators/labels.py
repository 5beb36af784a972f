"""Weak-supervision labels over the filled creator features.

``match_quality`` is a majority vote of five rules that vote 1, vote 0 or
abstain; ``roi_band`` sums rule points into Low (0), Medium (1) or High (2).
Both are computed on the filled feature values (missing values already 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTE_COLUMNS = ("vote_engagement", "vote_loyalty", "vote_consistency", "vote_cadence", "vote_micro")


def _vote(yes: Column, no: Column | None) -> Column:
    expr = F.when(yes, F.lit(1))
    if no is not None:
        expr = expr.when(no, F.lit(0))
    return expr.cast("int")


def vote_columns() -> dict[str, Column]:
    """The five rule votes; NULL means the rule abstains."""
    er = F.col("avg_engagement_rate")
    loyalty = F.col("subscriber_view_ratio")
    stability = F.col("er_stability")
    return {
        "vote_engagement": _vote(er > 0.04, er < 0.01),
        "vote_loyalty": _vote(loyalty > 0.3, loyalty < 0.05),
        "vote_consistency": _vote((stability < 0.02) & (F.col("view_consistency") > 0.6), stability > 0.05),
        "vote_cadence": _vote(F.col("posts_per_week") >= 1, F.col("posts_per_week") < 0.25),
        "vote_micro": _vote((F.col("size_band") == "micro") & (er > 0.05), None),
    }


def match_quality_from_votes(votes: list[Column]) -> tuple[Column, Column]:
    """(votes_cast, match_quality): 1 when at least half the cast votes are 1;
    with no votes cast, 1 when the engagement rate exceeds 0.02."""
    cast = sum((v.isNotNull().cast("int") for v in votes), F.lit(0))
    yes = sum((F.coalesce(v, F.lit(0)) for v in votes), F.lit(0))
    label = (
        F.when(cast > 0, F.when(2 * yes >= cast, 1).otherwise(0))
        .otherwise(F.when(F.col("avg_engagement_rate") > 0.02, 1).otherwise(0))
    )
    return cast.cast("int"), label.cast("int")


def match_quality() -> Column:
    """The binary match label as one column expression."""
    votes = list(vote_columns().values())
    return match_quality_from_votes(votes)[1]


def roi_points() -> Column:
    """Rule points: engagement (+2 / +1), loyalty (+2 / +1), consistency (+1),
    micro size (+1) and mega size (-1)."""
    er = F.col("avg_engagement_rate")
    loyalty = F.col("subscriber_view_ratio")
    points = (
        F.when(er > 0.05, 2).when(er > 0.025, 1).otherwise(0)
        + F.when(loyalty > 0.4, 2).when(loyalty > 0.15, 1).otherwise(0)
        + F.when(F.col("view_consistency") > 0.7, 1).otherwise(0)
        + F.when(F.col("size_band") == "micro", 1).otherwise(0)
        - F.when(F.col("size_band") == "mega", 1).otherwise(0)
    )
    return points.cast("int")


def roi_band_from_points(points: Column) -> Column:
    """High (2) from 4 points, Medium (1) from 2 points, else Low (0)."""
    return F.when(points >= 4, 2).when(points >= 2, 1).otherwise(0).cast("int")


def with_labels(features: DataFrame) -> DataFrame:
    """Append ``match_quality`` and ``roi_band`` to filled features."""
    return features.withColumn("match_quality", match_quality()).withColumn(
        "roi_band", roi_band_from_points(roi_points())
    )


def match_votes(features: DataFrame) -> DataFrame:
    """Each creator's five votes, the number cast and the resulting label."""
    votes = vote_columns()
    cast, label = match_quality_from_votes([F.col(c) for c in VOTE_COLUMNS])
    return (
        features.select("channel_id", "avg_engagement_rate", *[v.alias(k) for k, v in votes.items()])
        .select("channel_id", *VOTE_COLUMNS, cast.alias("votes_cast"), label.alias("match_quality"))
    )


def roi_points_table(features: DataFrame) -> DataFrame:
    """Each creator's rule points and ROI band."""
    pts = roi_points()
    return features.select("channel_id", pts.alias("points")).withColumn(
        "roi_band", roi_band_from_points(F.col("points"))
    )


# DuckDB forms over a relation `feat` of filled features.
VOTES_SQL_COLUMNS = """
  CASE WHEN avg_engagement_rate > 0.04 THEN 1 WHEN avg_engagement_rate < 0.01 THEN 0 END AS vote_engagement,
  CASE WHEN subscriber_view_ratio > 0.3 THEN 1 WHEN subscriber_view_ratio < 0.05 THEN 0 END AS vote_loyalty,
  CASE WHEN er_stability < 0.02 AND view_consistency > 0.6 THEN 1 WHEN er_stability > 0.05 THEN 0 END AS vote_consistency,
  CASE WHEN posts_per_week >= 1 THEN 1 WHEN posts_per_week < 0.25 THEN 0 END AS vote_cadence,
  CASE WHEN size_band = 'micro' AND avg_engagement_rate > 0.05 THEN 1 END AS vote_micro"""

POINTS_SQL = """(CASE WHEN avg_engagement_rate > 0.05 THEN 2 WHEN avg_engagement_rate > 0.025 THEN 1 ELSE 0 END
   + CASE WHEN subscriber_view_ratio > 0.4 THEN 2 WHEN subscriber_view_ratio > 0.15 THEN 1 ELSE 0 END
   + CASE WHEN view_consistency > 0.7 THEN 1 ELSE 0 END
   + CASE WHEN size_band = 'micro' THEN 1 ELSE 0 END
   - CASE WHEN size_band = 'mega' THEN 1 ELSE 0 END)"""
