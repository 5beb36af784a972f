"""Collection jobs: from landed responses to the channel and video tables,
and the summaries and checks run over a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.parsing import parse_utc
from creatorlens.operators.evaluation import exact_quantiles
from creatorlens.operators.snapshots import current_channels, current_videos
from creatorlens.sources import payloads as landed
from creatorlens.operators.snapshots import CURRENT_CHANNELS_CTE, CURRENT_VIDEOS_CTE, PARSE_UTC_SQL
from creatorlens.sources.payloads import CHANNEL_ITEMS_CTE, VIDEO_ITEMS_CTE
from creatorlens.sources.seeds import SEED_CATALOG_CTE

# Video category ids of the platform and their names.
CATEGORY_NAMES = {
    "1": "Film & Animation",
    "2": "Autos & Vehicles",
    "10": "Music",
    "15": "Pets & Animals",
    "17": "Sports",
    "19": "Travel & Events",
    "20": "Gaming",
    "22": "People & Blogs",
    "23": "Comedy",
    "24": "Entertainment",
    "25": "News & Politics",
    "26": "Howto & Style",
    "27": "Education",
    "28": "Science & Technology",
    "29": "Nonprofits & Activism",
}
UNKNOWN_CATEGORY = "Unknown"


def category_name(category_id: Column) -> Column:
    names = F.create_map(*[F.lit(x) for kv in CATEGORY_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(names, category_id), F.lit(UNKNOWN_CATEGORY))


def video_category_names(videos: DataFrame) -> DataFrame:
    return current_videos(videos, ("video_id", "channel_id", "category_id", "collected_at")).select(
        "video_id", "category_id", category_name(F.col("category_id")).alias("category_name")
    )


def latest_items(flat: DataFrame, payload_times: DataFrame) -> DataFrame:
    """Latest flattened channel item per channel_id by (fetched_at, fetch_id)."""
    with_time = flat.join(payload_times, "fetch_id")
    cols = [c for c in with_time.columns if c != "channel_id"]
    return with_time.groupBy("channel_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("_r")
    ).select("channel_id", "_r.*")


def collected_tables(catalog: DataFrame, channel_payloads: DataFrame, video_payloads: DataFrame):
    """(channels, videos, not_found) for the seeded channels.

    channels: the latest landed item of each found seed, flattened, with the
    seed's niche; videos: every landed video row of the found seeds;
    not_found: seed ids without any item."""
    flat = landed.flatten_channels(channel_payloads)
    times = channel_payloads.select("fetch_id", "fetched_at")
    latest = latest_items(flat, times)
    seeds = catalog.select("channel_id", "niche")
    channels = latest.join(seeds, "channel_id", "inner").drop("fetched_at")
    videos = landed.flatten_videos(video_payloads).join(channels.select("channel_id"), "channel_id", "left_semi")
    not_found = seeds.join(latest.select("channel_id"), "channel_id", "left_anti")
    return channels, videos, not_found


def raw_collection_status(catalog: DataFrame, channel_payloads: DataFrame, video_payloads: DataFrame) -> DataFrame:
    """One row per seed: found, title, subscribers and distinct videos landed."""
    times = channel_payloads.select("fetch_id", "fetched_at")
    latest = latest_items(landed.flatten_channels(channel_payloads), times).select(
        "channel_id", "title", "subscriber_count"
    )
    n_videos = landed.video_items(video_payloads).groupBy("channel_id").agg(
        F.count_distinct(F.col("item")["id"]).alias("_nv")
    )
    found = latest.select("channel_id").withColumn("found", F.lit(True))
    return (
        catalog.select("channel_id", "niche")
        .join(found, "channel_id", "left")
        .join(latest, "channel_id", "left")
        .join(n_videos, "channel_id", "left")
        .select(
            "channel_id", "niche",
            F.coalesce("found", F.lit(False)).alias("found"),
            "title", "subscriber_count",
            F.when(F.col("found"), F.coalesce("_nv", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_videos"),
        )
    )


def _strip_outer_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def resolve_references(requests: DataFrame, channels: DataFrame) -> DataFrame:
    """Resolve entered references: 'UC...' is an id; anything else is a
    handle matched to custom_url without '@', ignoring case (several matches
    give the smallest id; none gives NULL)."""
    refs = requests.select("requested").distinct()
    cleaned = refs.withColumn("_ref", _strip_outer_space(F.col("requested")))
    is_id = F.col("_ref").startswith("UC")
    handle = F.lower(F.regexp_replace(F.col("_ref"), r"^@+", ""))
    handles = cleaned.select("requested", "_ref", F.when(~is_id & (handle != ""), handle).alias("_h"))
    known = (
        current_channels(channels, ("custom_url",))
        .select("channel_id", F.lower(F.regexp_replace(F.col("custom_url"), r"^@", "")).alias("_h"))
        .filter(F.col("_h") != "")
        .join(handles.select("_h").filter(F.col("_h").isNotNull()).distinct(), "_h", "left_semi")
        .groupBy("_h").agg(F.min("channel_id").alias("_match"))
    )
    return handles.join(known, "_h", "left").select(
        "requested",
        F.when(F.col("_ref").startswith("UC"), F.col("_ref")).otherwise(F.col("_match")).alias("channel_id"),
    )


def collection_summary(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Channels, videos, videos per channel and subscriber range, overall and
    per niche (NULL niche is its own group)."""
    cur = current_channels(channels, ("subscriber_count", "niche"))
    per_channel = current_videos(videos, ("video_id", "channel_id", "collected_at")).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("_videos")
    )
    rows = cur.join(per_channel, "channel_id", "left").select(
        "niche", "subscriber_count", F.coalesce("_videos", F.lit(0)).alias("_videos")
    )
    agg = rows.groupingSets([[], ["niche"]], "niche").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("_videos").alias("videos"),
        F.min("subscriber_count").alias("subs_min"),
        F.max("subscriber_count").alias("subs_max"),
        F.grouping_id().alias("_g"),
    ).select(
        F.when(F.col("_g") == 1, "all").otherwise("niche").alias("scope"),
        F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("niche")).cast("string").alias("niche"),
        "channels", F.col("videos").cast("bigint").alias("videos"),
        (F.col("videos") / F.greatest(F.col("channels"), F.lit(1))).alias("videos_per_channel"),
        "subs_min", "subs_max",
    )
    # Exact medians without gathering a niche's values into one task.
    per_niche = exact_quantiles(rows, "subscriber_count", [0.5], ["niche"]).select(
        F.lit("niche").alias("_scope"), F.col("niche").alias("_niche"), "quantile")
    overall = exact_quantiles(rows, "subscriber_count", [0.5]).select(
        F.lit("all").alias("_scope"), F.lit(None).cast("string").alias("_niche"), "quantile")
    medians = per_niche.unionByName(overall)
    cond = (agg["scope"] == medians["_scope"]) & agg["niche"].eqNullSafe(medians["_niche"])
    return agg.join(medians, cond, "left").select(
        "scope", "niche", "channels", "videos", "videos_per_channel", "subs_min", "subs_max",
        F.col("quantile").alias("subs_median"),
    )


def subscriber_profile(channels: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    the current subscriber counts."""
    s = F.col("subscriber_count")
    cur = current_channels(channels, ("subscriber_count",)).filter(s.isNotNull())
    agg = cur.agg(
        F.count(s).alias("count"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("stddev"),
        F.min(s).alias("min"), F.max(s).alias("max"), F.lit(1).alias("_k"),
    )
    # Quartiles are exact and distributed; the three one-row results meet on
    # a constant key.
    q = exact_quantiles(cur, "subscriber_count", [0.25, 0.5, 0.75]).groupBy(F.lit(1).alias("_k")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return agg.join(q, "_k", "left").select("count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def subscriber_histogram(channels: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of log10(subscribers + 1), empty bins included.

    The range comes from one global min/max aggregate whose two numbers are
    then used as literals, so the bin assignment is a narrow projection."""
    x = F.log10(F.col("subscriber_count") + 1)
    values = current_channels(channels, ("subscriber_count",)).filter(F.col("subscriber_count").isNotNull()).select(x.alias("x"))
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    spark = channels.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, channels bigint")
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("channels"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"),
    )


QUARANTINE_REASONS = ("bad_time", "no_time", "future_time", "orphan", "null_count")


def video_quarantine(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct video rows a feature job cannot trust, with every reason:
    bad_time (text that is not an ISO-8601 UTC instant or an impossible
    date), no_time (NULL or empty), future_time (after collected_at), orphan
    (unknown channel) and null_count (a NULL view, like or comment count)."""
    rows = videos.select(
        "video_id", "collected_at", "channel_id", "published_at", "view_count", "like_count", "comment_count"
    ).dropDuplicates(["video_id", "collected_at"])
    known = channels.select("channel_id").distinct().withColumn("_known", F.lit(True))
    text = F.col("published_at")
    parsed = parse_utc(text)
    flagged = rows.join(known, "channel_id", "left").select(
        "video_id", "collected_at", "channel_id",
        F.array(
            F.when((text != "") & parsed.isNull(), F.lit("bad_time")),
            F.when(text.isNull() | (text == ""), F.lit("no_time")),
            F.when(parsed > F.col("collected_at"), F.lit("future_time")),
            F.when(F.col("_known").isNull(), F.lit("orphan")),
            F.when(F.col("view_count").isNull() | F.col("like_count").isNull() | F.col("comment_count").isNull(),
                   F.lit("null_count")),
        ).alias("_r"),
    )
    return flagged.select("video_id", "collected_at", "channel_id", F.array_compact("_r").alias("reasons")).filter(
        F.size("reasons") > 0
    )


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per reason, for the run report."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------------------
# DuckDB oracle queries.


VIDEO_CATEGORY_NAMES_SQL = "WITH" + CURRENT_VIDEOS_CTE + """
SELECT video_id, category_id, CASE category_id """ + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_NAMES.items()
) + """ ELSE 'Unknown' END AS category_name FROM cur_videos"""

_LATEST_ITEM_CTE = """
latest_item AS (
  SELECT * FROM (
    SELECT f.*, p.fetched_at,
           row_number() OVER (PARTITION BY f.channel_id ORDER BY p.fetched_at DESC, f.fetch_id DESC) AS _rn
    FROM flat_channels f JOIN channel_payloads p USING (fetch_id)) WHERE _rn = 1
)"""

RAW_COLLECTION_BUILD_SQL = "WITH" + SEED_CATALOG_CTE + "," + CHANNEL_ITEMS_CTE + "," + VIDEO_ITEMS_CTE + "," + _LATEST_ITEM_CTE + """
SELECT c.channel_id, c.niche, l.channel_id IS NOT NULL AS found, l.title, l.subscriber_count,
       CASE WHEN l.channel_id IS NULL THEN 0
            ELSE (SELECT count(DISTINCT item->>'id') FROM v_items v WHERE v.channel_id = c.channel_id) END::BIGINT AS n_videos
FROM catalog c LEFT JOIN latest_item l ON l.channel_id = c.channel_id"""

RESOLVE_REFERENCES_SQL = "WITH" + CURRENT_CHANNELS_CTE + """,
refs AS (SELECT DISTINCT requested, regexp_replace(requested, '^\\s+|\\s+$', '', 'g') AS ref FROM channel_payloads),
handles AS (SELECT requested, ref, CASE WHEN NOT starts_with(ref, 'UC')
                    AND lower(regexp_replace(ref, '^@+', '')) <> '' THEN lower(regexp_replace(ref, '^@+', '')) END AS h FROM refs),
known AS (SELECT lower(regexp_replace(custom_url, '^@', '')) AS h, min(channel_id) AS channel_id
          FROM cur_channels WHERE lower(regexp_replace(custom_url, '^@', '')) <> '' GROUP BY 1)
SELECT requested, CASE WHEN starts_with(ref, 'UC') THEN ref ELSE k.channel_id END AS channel_id
FROM handles LEFT JOIN known k USING (h)"""

COLLECTION_SUMMARY_SQL = "WITH" + CURRENT_CHANNELS_CTE + "," + CURRENT_VIDEOS_CTE + """,
per AS (
  SELECT c.niche, c.subscriber_count,
         (SELECT count(*) FROM cur_videos v WHERE v.channel_id = c.channel_id) AS nv
  FROM cur_channels c
)
SELECT 'all' AS scope, NULL::VARCHAR AS niche, count(*) AS channels, sum(nv)::BIGINT AS videos,
       sum(nv) / greatest(count(*), 1) AS videos_per_channel, min(subscriber_count) AS subs_min,
       max(subscriber_count) AS subs_max, median(subscriber_count)::DOUBLE AS subs_median FROM per
UNION ALL
SELECT 'niche', niche, count(*), sum(nv)::BIGINT, sum(nv) / greatest(count(*), 1), min(subscriber_count),
       max(subscriber_count), median(subscriber_count)::DOUBLE FROM per GROUP BY niche"""

SUBSCRIBER_PROFILE_SQL = "WITH" + CURRENT_CHANNELS_CTE + """
SELECT count(subscriber_count) AS count, avg(subscriber_count) AS mean, stddev_samp(subscriber_count) AS stddev,
       min(subscriber_count) AS min, quantile_cont(subscriber_count, 0.25) AS p25,
       quantile_cont(subscriber_count, 0.5) AS p50, quantile_cont(subscriber_count, 0.75) AS p75,
       max(subscriber_count) AS max
FROM cur_channels WHERE subscriber_count IS NOT NULL"""

SUBSCRIBER_HISTOGRAM_SQL = "WITH" + CURRENT_CHANNELS_CTE + """,
x AS (SELECT log10(subscriber_count + 1) AS x FROM cur_channels WHERE subscriber_count IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM x),
b AS (SELECT CASE WHEN r.w > 0 THEN least(floor((x.x - r.lo) / r.w), 29) ELSE 0 END::INTEGER AS bin FROM x, r)
SELECT g.bin::INTEGER AS bin, r.lo + g.bin * r.w AS lower, r.lo + (g.bin + 1) * r.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS channels
FROM range(30) g(bin), r WHERE r.lo IS NOT NULL"""

VIDEO_QUARANTINE_SQL = """WITH rows AS (
  SELECT DISTINCT ON (video_id, collected_at) video_id, collected_at, channel_id, published_at,
         view_count, like_count, comment_count FROM videos
), flagged AS (
  SELECT video_id, collected_at, channel_id,
         [CASE WHEN published_at <> '' AND {p} IS NULL THEN 'bad_time' END,
          CASE WHEN published_at IS NULL OR published_at = '' THEN 'no_time' END,
          CASE WHEN {p} > collected_at THEN 'future_time' END,
          CASE WHEN channel_id NOT IN (SELECT channel_id FROM channels) THEN 'orphan' END,
          CASE WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL THEN 'null_count' END] AS r
  FROM rows
)
SELECT video_id, collected_at, channel_id, list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM flagged
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0""".format(p=PARSE_UTC_SQL.format("published_at"))

VIDEO_QUARANTINE_COUNTS_SQL = "WITH q AS (" + VIDEO_QUARANTINE_SQL + """)
SELECT reason, count(*) AS rows FROM (SELECT unnest(reasons) AS reason FROM q) GROUP BY reason"""
