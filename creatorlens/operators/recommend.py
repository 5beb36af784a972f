"""Campaign recommendation, leaderboards, comparisons and display exports.

A campaign is a set of filter values chosen by a brand: a niche, allowed size
bands, a minimum engagement in percent, a minimum subscriber count and the
number of creators wanted.  Creators are scored once and ranked per campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Request tables (campaigns, shortlists) at most this long are broadcast;
# longer ones are joined by a shuffle on the join key.
BROADCAST_REQUEST_ROWS = 200_000

# What campaigns filter creators by and report of them.
POOL_COLUMNS = ("title", "niche", "size_band", "subscriber_count", "avg_engagement_rate")

ROI_LABELS = ("Low", "Medium", "High")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_REQUEST_ROWS) -> DataFrame:
    """Hint a broadcast only for a table proven small by counting it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def campaign_condition(creator_alias: str = "c", campaign_alias: str = "k") -> Column:
    """Creator matches a campaign: same niche (exact), size band allowed (an
    empty list allows all), engagement percent and subscribers at the minimum."""
    c = lambda name: F.col(f"{creator_alias}.{name}")
    k = lambda name: F.col(f"{campaign_alias}.{name}")
    sizes = F.coalesce(k("sizes"), F.array().cast("array<string>"))
    return (
        (c("niche") == k("niche"))
        & ((F.size(sizes) == 0) | F.array_contains(sizes, c("size_band")))
        & (c("avg_engagement_rate") * 100 >= k("min_er_pct"))
        & (c("subscriber_count") >= k("min_subs"))
    )


def campaign_pairs(serving: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(campaign, creator) pairs that match; the campaign side is broadcast
    when small, so creators are not shuffled by niche (a hot niche would
    otherwise land in one task).  With scored creators, pairs can be ranked where
    they are made and only each task's best ones are shuffled."""
    k = bounded_broadcast(campaigns).alias("k")
    return serving.alias("c").join(k, campaign_condition(), "inner").select("k.campaign_id", "k.top_n", "c.*")


def matching_creators(serving: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Creators that match at least one campaign (filter before scoring)."""
    k = bounded_broadcast(campaigns).alias("k")
    return serving.alias("c").join(k, campaign_condition(), "left_semi")


def top_per_campaign(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign the top_n pairs by match_score descending, channel_id
    ascending; ranks 1, 2, ... with no shared ranks.

    The largest top_n is a literal bound, so Spark cuts each campaign to it
    before the shuffle."""
    most = campaigns.agg(F.max("top_n")).first()[0] or 0
    w = Window.partitionBy("campaign_id").orderBy(F.col("match_score").desc(), F.col("channel_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= most).filter(F.col("rank") <= F.col("top_n"))


def recommendations(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    return top_per_campaign(pairs, campaigns).select(
        "campaign_id", "rank", "channel_id", "title", "match_score", "predicted_roi_band",
        "subscriber_count", "avg_engagement_rate",
    )


def campaign_summary(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Size and quality of each campaign's whole matching pool (before the cut)."""
    agg = pairs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.col("avg_engagement_rate") * 100).alias("mean_engagement_pct"),
        F.count_if(F.col("predicted_roi_band") == 2).alias("high_roi"),
        F.avg("match_score").alias("mean_match_score"),
    )
    return campaigns.select("campaign_id").join(agg, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        "mean_engagement_pct",
        F.coalesce("high_roi", F.lit(0)).alias("high_roi"),
        "mean_match_score",
    )


def niche_leaderboard(scored_serving: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scoring creators per niche (window group limit per niche)."""
    w = Window.partitionBy("niche").orderBy(F.col("match_score").desc(), F.col("channel_id").asc())
    return (
        scored_serving.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("niche", "rank", "channel_id", "match_score", "predicted_roi_band")
    )


def creators_by_title(creators: DataFrame, titles: DataFrame) -> DataFrame:
    """For each looked-up title (exact text), the creator with the smallest
    channel_id among those with that title."""
    wanted = bounded_broadcast(titles.select("title").distinct())
    return (
        creators.join(wanted, "title", "left_semi")
        .groupBy("title").agg(F.min("channel_id").alias("channel_id"))
    )


def roi_label(band: Column) -> Column:
    expr = F.when(band == 0, F.lit(ROI_LABELS[0]))
    for i, name in enumerate(ROI_LABELS[1:], start=1):
        expr = expr.when(band == i, F.lit(name))
    return expr


def compare_shortlists(shortlists: DataFrame, creators: DataFrame, scores: DataFrame) -> DataFrame:
    """Side-by-side rows per shortlist entry and the best creator by score
    (ties to the lowest position)."""
    picked = creators_by_title(creators, shortlists)
    rows = (
        shortlists.join(picked, "title", "inner")
        .join(creators.select("channel_id", "niche", "subscriber_count", "avg_engagement_rate"), "channel_id")
        .join(scores.select("channel_id", "match_score", "predicted_roi_band"), "channel_id")
    )
    w = Window.partitionBy("shortlist_id").orderBy(F.col("match_score").desc(), F.col("position").asc())
    return rows.select(
        "shortlist_id", "position", "channel_id", "niche", "subscriber_count",
        (F.col("avg_engagement_rate") * 100).alias("engagement_pct"),
        (F.col("match_score") * 100).alias("score_pct"),
        roi_label(F.col("predicted_roi_band")).alias("roi_label"),
        (F.row_number().over(w) == 1).alias("is_best"),
    )


PROFILE_COLUMNS = (
    "niche", "country", "subscriber_count", "total_views", "video_count", "avg_engagement_rate",
    "posts_per_week", "subscriber_view_ratio", "view_consistency", "size_band",
)


def creator_profiles(titles: DataFrame, creators: DataFrame, scores: DataFrame) -> DataFrame:
    """The scored profile of the creator behind each looked-up title."""
    picked = creators_by_title(creators, titles)
    return (
        picked.join(creators.select("channel_id", *PROFILE_COLUMNS), "channel_id")
        .join(scores.select("channel_id", "match_score", "predicted_roi_band"), "channel_id")
        .select("title", "channel_id", *PROFILE_COLUMNS, "match_score", "predicted_roi_band")
    )


def abbreviated_count(s: Column) -> Column:
    """1,250,000 -> '1.3M', 1,250 -> '1.3K' (half up, in integer arithmetic),
    999 -> '999'."""
    def tenths(unit: int) -> Column:
        t = F.floor((s + F.lit(unit // 20)) / F.lit(unit // 10)).cast("bigint")
        return F.concat((t / 10).cast("bigint").cast("string"), F.lit("."), (t % 10).cast("string"))

    return (
        F.when(s >= 1_000_000, F.concat(tenths(1_000_000), F.lit("M")))
        .when(s >= 1_000, F.concat(tenths(1_000), F.lit("K")))
        .otherwise(s.cast("bigint").cast("string"))
    )


def score_tier(score: Column) -> Column:
    return F.when(score >= 0.8, "high").when(score >= 0.5, "medium").otherwise("low")


def creator_report(creators: DataFrame, scores: DataFrame) -> DataFrame:
    """Display columns for export: abbreviated subscribers, ROI label, score
    tier and upper-case size band."""
    return creators.select("channel_id", "subscriber_count", "size_band").join(
        scores.select("channel_id", "match_score", "predicted_roi_band"), "channel_id"
    ).select(
        "channel_id",
        abbreviated_count(F.col("subscriber_count")).alias("subscribers_text"),
        roi_label(F.col("predicted_roi_band")).alias("roi_label"),
        score_tier(F.col("match_score")).alias("score_tier"),
        F.upper("size_band").alias("size_label"),
    )


# DuckDB oracle selects over `serving` (served creators), `scores`, `creators`,
# `campaigns` and `shortlists`.
CAMPAIGN_PAIRS_CTE = """
pairs AS (
  SELECT k.campaign_id, k.top_n, c.channel_id, c.title, c.subscriber_count, c.avg_engagement_rate,
         s.match_score, s.predicted_roi_band
  FROM serving c JOIN campaigns k
    ON c.niche = k.niche AND (len(coalesce(k.sizes, [])) = 0 OR list_contains(k.sizes, c.size_band))
   AND c.avg_engagement_rate * 100 >= k.min_er_pct AND c.subscriber_count >= k.min_subs
  JOIN scores s USING (channel_id)
)"""

CAMPAIGN_RECOMMENDATION_SELECT = """SELECT campaign_id, rank, channel_id, title, match_score, predicted_roi_band,
       subscriber_count, avg_engagement_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY match_score DESC, channel_id ASC)::INTEGER AS rank
  FROM pairs) WHERE rank <= top_n"""

CAMPAIGN_SUMMARY_SELECT = """SELECT k.campaign_id, count(p.channel_id) AS matches,
       avg(p.avg_engagement_rate * 100) AS mean_engagement_pct,
       count(p.channel_id) FILTER (WHERE p.predicted_roi_band = 2) AS high_roi,
       avg(p.match_score) AS mean_match_score
FROM campaigns k LEFT JOIN pairs p USING (campaign_id) GROUP BY k.campaign_id"""

NICHE_LEADERBOARD_SELECT = """SELECT niche, rank, channel_id, match_score, predicted_roi_band FROM (
  SELECT c.niche, c.channel_id, s.match_score, s.predicted_roi_band,
         row_number() OVER (PARTITION BY c.niche ORDER BY s.match_score DESC, c.channel_id ASC)::INTEGER AS rank
  FROM serving c JOIN scores s USING (channel_id)) WHERE rank <= 10"""

_TITLE_PICK = """picked AS (
  SELECT title, min(channel_id) AS channel_id FROM creators
  WHERE title IN (SELECT title FROM shortlists) GROUP BY title
)"""

CREATOR_COMPARISON_SELECT = _TITLE_PICK + """
SELECT l.shortlist_id, l.position, p.channel_id, c.niche, c.subscriber_count,
       c.avg_engagement_rate * 100 AS engagement_pct, s.match_score * 100 AS score_pct,
       CASE s.predicted_roi_band WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS roi_label,
       row_number() OVER (PARTITION BY l.shortlist_id ORDER BY s.match_score DESC, l.position ASC) = 1 AS is_best
FROM shortlists l JOIN picked p USING (title) JOIN creators c ON c.channel_id = p.channel_id
JOIN scores s ON s.channel_id = p.channel_id"""

CREATOR_PROFILE_SELECT = _TITLE_PICK + """
SELECT p.title, p.channel_id, c.niche, c.country, c.subscriber_count, c.total_views, c.video_count,
       c.avg_engagement_rate, c.posts_per_week, c.subscriber_view_ratio, c.view_consistency, c.size_band,
       s.match_score, s.predicted_roi_band
FROM picked p JOIN creators c ON c.channel_id = p.channel_id JOIN scores s ON s.channel_id = p.channel_id"""

ATTACH_PREDICTIONS_SELECT = """SELECT c.channel_id, c.match_quality, s.match_score, s.predicted_roi_band
FROM creators c JOIN scores s USING (channel_id)"""

_TENTHS_SQL = "((subscriber_count + {half}) // {tenth})"

CREATOR_REPORT_SELECT = """SELECT c.channel_id,
  CASE WHEN subscriber_count >= 1000000 THEN ({m} // 10)::VARCHAR || '.' || ({m} % 10)::VARCHAR || 'M'
       WHEN subscriber_count >= 1000 THEN ({k} // 10)::VARCHAR || '.' || ({k} % 10)::VARCHAR || 'K'
       ELSE subscriber_count::VARCHAR END AS subscribers_text,
  CASE s.predicted_roi_band WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS roi_label,
  CASE WHEN s.match_score >= 0.8 THEN 'high' WHEN s.match_score >= 0.5 THEN 'medium' ELSE 'low' END AS score_tier,
  upper(c.size_band) AS size_label
FROM creators c JOIN scores s USING (channel_id)""".format(
    m=_TENTHS_SQL.format(half=50000, tenth=100000), k=_TENTHS_SQL.format(half=50, tenth=100)
)
