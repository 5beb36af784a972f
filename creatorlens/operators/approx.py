"""Approximate aggregates for catalog facets and monitoring at any size.

Each uses a mergeable sketch (quantile summaries, HyperLogLog++) or a
fixed-size histogram, so map tasks pre-aggregate and no group is ever
gathered whole into one task, however large a channel or niche is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.features import engagement_rate
from creatorlens.operators.snapshots import current_channels, current_videos

SUBSCRIBER_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Quantile-summary accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
MEDIAN_ACCURACY = 1_000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Equal-width score bins of the approximate ROC AUC.
AUC_BINS = 1 << 16


def approx_subscriber_quantiles(channels: DataFrame, ps=SUBSCRIBER_PERCENTILES) -> DataFrame:
    """Subscriber percentiles of current channels; each value is an input
    value whose rank is within m / QUANTILE_ACCURACY of the exact one."""
    s = F.col("subscriber_count")
    q = current_channels(channels, ("subscriber_count",)).filter(s.isNotNull()).agg(
        F.percentile_approx(s, list(ps), QUANTILE_ACCURACY).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), F.col("value").cast("bigint")
    )


def approx_engagement_medians(videos: DataFrame) -> DataFrame:
    """Per channel over all current videos: exact count, approximate median
    views and median engagement rate (NULL counts as 0)."""
    cur = current_videos(videos, ("video_id", "channel_id", "view_count", "like_count", "comment_count", "collected_at"))
    views = F.coalesce("view_count", F.lit(0))
    rate = engagement_rate(F.coalesce("like_count", F.lit(0)), F.coalesce("comment_count", F.lit(0)), views)
    return cur.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx(views, 0.5, MEDIAN_ACCURACY).cast("double").alias("median_views"),
        F.percentile_approx(rate, 0.5, MEDIAN_ACCURACY).alias("median_rate"),
    )


def approx_distinct_countries(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Per niche: exact channel count, approximate distinct countries and
    distinct video categories."""
    cur = current_channels(channels, ("country", "niche"))
    per_niche = cur.groupBy("niche").agg(
        F.count(F.lit(1)).alias("channels"),
        F.approx_count_distinct("country", DISTINCT_RSD).alias("countries"),
    )
    vids = current_videos(videos, ("video_id", "channel_id", "category_id", "collected_at")).join(
        cur.select("channel_id", "niche"), "channel_id"
    )
    cats = vids.groupBy("niche").agg(F.approx_count_distinct("category_id", DISTINCT_RSD).alias("categories"))
    return per_niche.join(cats, per_niche["niche"].eqNullSafe(cats["niche"]), "left").select(
        per_niche["niche"], "channels", "countries", F.coalesce("categories", F.lit(0)).alias("categories")
    )


def approx_roc_auc(scored: DataFrame, score: str = "match_score", label: str = "match_quality",
                   bins: int = AUC_BINS) -> DataFrame:
    """ROC AUC from a fixed-size histogram of scores in [0, 1]: pairs in the
    same bin count as ties.  The histogram has at most ``bins`` rows however
    many creators are scored, so the running sum over it is cheap."""
    from pyspark.sql import Window

    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("long")
    hist = scored.groupBy(b.alias("bin")).agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg"))
    # The window runs over histogram bins (bounded by ``bins``), not creators.
    above = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    terms = hist.select(
        "pos", "neg", F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above")
    )
    agg = terms.agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("s"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("s") / (F.col("P") * F.col("N"))).alias("roc_auc"))
