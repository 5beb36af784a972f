"""Model evaluation over a scored table.

The input is any table of labels and predictions: ``match_quality`` with
``match_score`` / ``predicted_match`` for the binary model, ``roi_band`` with
``roi_probs`` / ``predicted_roi_band`` for the three-class model.  Chart
functions return the table behind the chart.

Curves need running totals in score order.  A window over the whole table
would funnel every row through one task, so ``running_totals`` cuts the
distinct scores into quantile buckets, takes per-bucket totals (a table of
at most groups x buckets rows), turns them into offsets, and runs the window
inside each bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MATCH_CLASSES = (0, 1)
ROI_CLASSES = (0, 1, 2)
# Buckets for the distributed running sums of the curve functions.
CURVE_BUCKETS = 64


def _div(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


def _long_predictions(scored: DataFrame) -> DataFrame:
    """(model, actual, predicted) rows for both models."""
    pairs = F.array(
        F.struct(F.lit("match").alias("model"), F.col("match_quality").alias("actual"),
                 F.col("predicted_match").alias("predicted")),
        F.struct(F.lit("roi").alias("model"), F.col("roi_band").alias("actual"),
                 F.col("predicted_roi_band").alias("predicted")),
    )
    return scored.select(F.explode(pairs).alias("p")).select("p.*")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (model, actual, predicted) over the full class grid, with
    percent of the model's rows."""
    long = _long_predictions(scored)
    counts = long.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    k = F.when(F.col("model") == "match", len(MATCH_CLASSES)).otherwise(len(ROI_CLASSES))
    grid = totals.select(
        "model", "rows",
        F.explode(F.sequence(F.lit(0), k - 1)).alias("actual"),
    ).select("model", "rows", "actual", F.explode(F.sequence(F.lit(0), k - 1)).alias("predicted"))
    return grid.join(counts, ["model", "actual", "predicted"], "left").select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).alias("n"),
        (F.lit(100.0) * F.coalesce("n", F.lit(0)) / F.col("rows")).alias("pct"),
    )


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the match predictions."""
    y, p = F.col("match_quality"), F.col("predicted_match")
    agg = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if(y == p).alias("correct"),
        F.count(F.lit(1)).alias("rows"),
    )
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        _div(F.col("correct"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _div(2 * precision * recall, precision + recall).alias("f1"),
    )


def class_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and macro
    and support-weighted averages, for both models."""
    long = _long_predictions(scored)
    per_class = long.select(
        "model",
        F.explode(F.array(
            F.struct(F.col("actual").alias("cls"), F.lit(1).alias("sup"), F.lit(0).alias("pred"),
                     (F.col("actual") == F.col("predicted")).cast("int").alias("tp")),
            F.struct(F.col("predicted").alias("cls"), F.lit(0).alias("sup"), F.lit(1).alias("pred"),
                     F.lit(0).alias("tp")),
        )).alias("e"),
    ).select("model", "e.*").groupBy("model", "cls").agg(
        F.sum("sup").alias("support"), F.sum("pred").alias("predicted"), F.sum("tp").alias("tp")
    ).filter((F.col("support") > 0) | (F.col("predicted") > 0))
    precision = _div(F.col("tp"), F.col("predicted"))
    recall = _div(F.col("tp"), F.col("support"))
    classes = per_class.select(
        "model", F.col("cls").cast("string").alias("label"),
        precision.alias("precision"), recall.alias("recall"), "support", "tp",
    ).withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    summary = classes.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("total"), F.sum("tp").alias("correct"),
    )
    rows = summary.select(
        "model",
        F.explode(F.array(
            F.struct(F.lit("macro").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                     F.col("mf").alias("f1"), F.col("total").alias("support")),
            F.struct(F.lit("weighted").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                     F.col("wf").alias("f1"), F.col("total").alias("support")),
            F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"),
                     _div(F.col("correct"), F.col("total")).alias("f1"), F.col("total").alias("support")),
        )).alias("r"),
    ).select("model", "r.*")
    return classes.select("model", "label", "precision", "recall", "f1", "support").unionByName(rows)


def running_totals(df: DataFrame, score: str, sums: list[str], groups: list[str] | None = None,
                   buckets: int = CURVE_BUCKETS) -> DataFrame:
    """For each row (one per distinct (groups, score)), add ``cum_<c>`` = the
    sum of ``c`` over rows of the same groups with score >= this score, and
    ``tot_<c>`` = the sum over the whole group.

    The window over rows never spans more than one (groups, bucket)
    partition; offsets and totals come from windows over the small table of
    per-bucket sums."""
    groups = groups or []
    cuts = sorted(set(df.approxQuantile(score, [i / buckets for i in range(1, buckets)], 0.001)))
    s = F.col(score)
    bucket = sum((F.when(F.lit(float(c)) > s, 1).otherwise(0) for c in cuts), F.lit(0))
    tagged = df.withColumn("_bucket", bucket)
    per_bucket = tagged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
        *[F.sum(f"_b_{c}").over(whole).alias(f"tot_{c}") for c in sums],
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(s.desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Group keys match null-safely: a NULL group is a group of its own.
    off = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in groups], *[c for c in offsets.columns if c not in groups])
    cond = tagged["_bucket"] == off["_bucket"]
    for g in groups:
        cond = cond & tagged[g].eqNullSafe(off[f"_g_{g}"])
    joined = tagged.join(off, cond, "inner").drop(off["_bucket"])
    return joined.select(
        *[tagged[c] for c in df.columns],
        *[(F.sum(c).over(within) + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in sums],
        *[f"tot_{c}" for c in sums],
    )


def score_counts(df: DataFrame, score: str, label: str, groups: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct (groups, score), with running
    totals from the top score down and the group's class totals."""
    groups = groups or []
    y = F.col(label).cast("long")
    counts = df.groupBy(*groups, F.col(score).alias("t")).agg(
        F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg"), F.lit(1).alias("one")
    )
    run = running_totals(counts, "t", ["pos", "neg", "one"], groups)
    return run.withColumnRenamed("tot_pos", "P").withColumnRenamed("tot_neg", "N").drop("tot_one")


def roc_curve(scored: DataFrame, score: str = "match_score", label: str = "match_quality") -> DataFrame:
    """Point 0 at (0, 0), then one point per distinct score, descending."""
    c = score_counts(scored, score, label)
    points = c.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("t").alias("threshold"),
        F.try_divide(F.col("cum_neg"), F.col("N")).cast("double").alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("tpr"),
    )
    origin = scored.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def auc_from_counts(c: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve, written as the share of
    (positive, negative) pairs ranked correctly, ties counting one half;
    NULL when a class is absent."""
    groups = groups or []
    term = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    agg = c.groupBy(*groups).agg(F.sum(term).alias("_s"), F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def roc_auc(scored: DataFrame, score: str = "match_score", label: str = "match_quality") -> DataFrame:
    return auc_from_counts(score_counts(scored, score, label))


def best_threshold(scored: DataFrame) -> DataFrame:
    """The curve point maximising tpr - fpr; ties to the highest threshold."""
    pts = roc_curve(scored).filter(F.col("point") > 0).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = pts.agg(F.max_by(F.struct("threshold", "tpr", "fpr", "j"), F.struct("j", "threshold")).alias("b"))
    return best.select("b.*")


def pr_curve(scored: DataFrame) -> DataFrame:
    c = score_counts(scored, "match_score", "match_quality")
    return c.select(
        F.col("t").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("recall"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-sum average precision and the positive-rate baseline."""
    c = score_counts(scored, "match_score", "match_quality")
    term = F.try_divide(F.col("pos"), F.col("P")) * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return c.agg(
        F.sum(term).cast("double").alias("average_precision"),
        (F.first("P") / (F.first("P") + F.first("N"))).alias("baseline"),
    )


def _roi_long(scored: DataFrame) -> DataFrame:
    """(class, score, label) rows: each ROI class against the rest."""
    return scored.select(
        F.posexplode("roi_probs").alias("class", "score"), F.col("roi_band")
    ).select(F.col("class").cast("int"), "score", (F.col("roi_band") == F.col("class")).cast("int").alias("label"))


def brier_score(scored: DataFrame) -> DataFrame:
    match = scored.agg(F.avg(F.pow(F.col("match_score") - F.col("match_quality"), 2)).alias("brier")).select(
        F.lit("match").alias("model"), F.lit(1).alias("class"), "brier"
    )
    per_class = _roi_long(scored).groupBy("class").agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))
    roi = per_class.select(F.lit("roi").alias("model"), "class", "brier")
    mean = per_class.agg(F.avg("brier").alias("brier")).select(
        F.lit("roi").alias("model"), F.lit(None).cast("int").alias("class"), "brier"
    )
    return match.unionByName(roi).unionByName(mean)


def ovr_roc(scored: DataFrame) -> DataFrame:
    """One-versus-rest AUC per ROI class and their unweighted mean."""
    per_class = auc_from_counts(score_counts(_roi_long(scored), "score", "label", ["class"]), ["class"])
    mean = per_class.agg(F.avg("roc_auc").alias("roc_auc")).select(F.lit(None).cast("int").alias("class"), "roc_auc")
    return per_class.select("class", "roc_auc").unionByName(mean)


def calibration_bin(p: Column, k: int) -> Column:
    """Number of inner edges 1/k .. (k-1)/k strictly below p."""
    return sum((F.when(F.lit(i / k) < p, 1).otherwise(0) for i in range(1, k)), F.lit(0)).cast("int")


def calibration_bins(scored: DataFrame, match_bins: int = 10, roi_bins: int = 8) -> DataFrame:
    match = scored.select(
        F.lit("match").alias("model"), F.lit(1).alias("class"),
        calibration_bin(F.col("match_score"), match_bins).alias("bin"),
        F.col("match_score").alias("p"), F.col("match_quality").cast("double").alias("y"),
    )
    roi = _roi_long(scored).select(
        F.lit("roi").alias("model"), "class", calibration_bin(F.col("score"), roi_bins).alias("bin"),
        F.col("score").alias("p"), F.col("label").cast("double").alias("y"),
    )
    return match.unionByName(roi).groupBy("model", "class", "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_score"), F.avg("y").alias("positive_share")
    )


def score_histogram(scored: DataFrame, match_bins: int = 30, roi_bins: int = 20) -> DataFrame:
    """Equal-width bin counts of predicted probabilities per actual class."""
    match = scored.select(
        F.lit("match").alias("model"), F.col("match_quality").alias("actual"), F.lit(1).alias("prob_class"),
        F.lit(match_bins).alias("nbins"), F.col("match_score").alias("v"),
    )
    roi = scored.select(
        F.col("roi_band").alias("actual"), F.posexplode("roi_probs").alias("prob_class", "v")
    ).select(F.lit("roi").alias("model"), "actual", F.col("prob_class").cast("int"),
             F.lit(roi_bins).alias("nbins"), "v")
    values = match.unionByName(roi)
    keys = ["model", "actual", "prob_class"]
    ranges = values.groupBy(*keys).agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.first("nbins").alias("nbins"))
    ranges = ranges.select(
        *keys, "nbins",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nbins"))
    binned = values.drop("nbins").join(ranges.select(*keys, "lo", "w", "nbins"), keys).select(
        *keys, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.col("nbins") - 1).cast("int").alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        "model", F.col("actual").cast("int"), "prob_class", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )


def grade_auc(v: Column) -> Column:
    return F.when(v >= 0.85, "EXCELLENT").when(v >= 0.75, "GOOD").when(v >= 0.65, "FAIR").when(v.isNotNull(), "POOR")


def grade_match_brier(v: Column) -> Column:
    return F.when(v <= 0.1, "EXCELLENT").when(v <= 0.2, "GOOD").when(v <= 0.25, "FAIR").when(v.isNotNull(), "POOR")


def grade_roi_brier(v: Column) -> Column:
    return F.when(v <= 0.15, "EXCELLENT").when(v <= 0.25, "GOOD").when(v.isNotNull(), "FAIR")


def metric_grades(scored: DataFrame) -> DataFrame:
    auc = roc_auc(scored).select(F.lit("match_roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    b = brier_score(scored)
    mb = b.filter(F.col("model") == "match").select(F.lit("match_brier").alias("metric"), F.col("brier").alias("value"))
    rb = b.filter((F.col("model") == "roi") & F.col("class").isNull()).select(
        F.lit("roi_mean_brier").alias("metric"), F.col("brier").alias("value")
    )
    rows = auc.unionByName(mb).unionByName(rb)
    m = F.col("metric")
    grade = (
        F.when(m == "match_roc_auc", grade_auc(F.col("value")))
        .when(m == "match_brier", grade_match_brier(F.col("value")))
        .otherwise(grade_roi_brier(F.col("value")))
    )
    return rows.select("metric", "value", grade.alias("grade"))


def match_eval_by_niche(scored: DataFrame) -> DataFrame:
    """Per niche: rows, positives, accuracy and ROC AUC of the match score."""
    base = scored.groupBy("niche").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("match_quality") == 1).alias("positives"),
        F.avg((F.col("predicted_match") == F.col("match_quality")).cast("double")).alias("accuracy"),
    )
    auc = auc_from_counts(score_counts(scored, "match_score", "match_quality", ["niche"]), ["niche"])
    return base.join(auc, "niche", "left").select("niche", "rows", "positives", "accuracy", "roc_auc")


# ---------------------------------------------------------------------------
# DuckDB oracle selects over a relation `scored(channel_id, niche,
# match_quality, roi_band, match_score, predicted_match, roi_probs,
# predicted_roi_band)`.

SCORED_SET_CTE = """
scored AS (
  SELECT c.channel_id, c.niche, c.match_quality, c.roi_band, s.match_score, s.predicted_match,
         s.roi_probs, s.predicted_roi_band
  FROM creators c JOIN scores s USING (channel_id)
),
preds AS (
  SELECT 'match' AS model, match_quality AS actual, predicted_match AS predicted FROM scored
  UNION ALL SELECT 'roi', roi_band, predicted_roi_band FROM scored
),
roi_long AS (
  SELECT c - 1 AS class, roi_probs[c] AS score, (roi_band = c - 1)::INT AS label, roi_band
  FROM scored, range(1, 4) r(c)
),
match_counts AS (
  SELECT t, pos, neg, P, N,
         sum(pos) OVER (ORDER BY t DESC) AS cum_pos, sum(neg) OVER (ORDER BY t DESC) AS cum_neg,
         row_number() OVER (ORDER BY t DESC) AS point
  FROM (SELECT match_score AS t, sum(match_quality)::BIGINT AS pos, (count(*) - sum(match_quality))::BIGINT AS neg
        FROM scored GROUP BY 1),
       (SELECT sum(match_quality)::BIGINT AS P, (count(*) - sum(match_quality))::BIGINT AS N FROM scored)
)"""

CONFUSION_MATRIX_SELECT = """SELECT g.model, g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted,
       count(p.model) AS n, 100.0 * count(p.model) / max(t.rows) AS pct
FROM (SELECT 'match' AS model, a AS actual, b AS predicted FROM range(2) x(a), range(2) y(b)
      UNION ALL SELECT 'roi', a, b FROM range(3) x(a), range(3) y(b)) g
JOIN (SELECT model, count(*) AS rows FROM preds GROUP BY model) t ON t.model = g.model
LEFT JOIN preds p ON p.model = g.model AND p.actual = g.actual AND p.predicted = g.predicted
GROUP BY g.model, g.actual, g.predicted"""

BINARY_METRICS_SELECT = """SELECT
  coalesce(correct / nullif(n, 0), 0.0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * (coalesce(tp / nullif(tp + fp, 0), 0.0) * coalesce(tp / nullif(tp + fn, 0), 0.0))
           / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1
FROM (SELECT count(*) FILTER (WHERE match_quality = 1 AND predicted_match = 1) AS tp,
             count(*) FILTER (WHERE match_quality = 0 AND predicted_match = 1) AS fp,
             count(*) FILTER (WHERE match_quality = 1 AND predicted_match = 0) AS fn,
             count(*) FILTER (WHERE match_quality = predicted_match) AS correct, count(*) AS n FROM scored)"""

CLASS_REPORT_SELECT = """, cls AS (
  SELECT model, c AS label_int,
         count(*) FILTER (WHERE actual = c) AS support,
         count(*) FILTER (WHERE predicted = c) AS predicted_n,
         count(*) FILTER (WHERE actual = c AND predicted = c) AS tp
  FROM preds, (SELECT DISTINCT actual AS c FROM preds UNION SELECT DISTINCT predicted FROM preds) k
  GROUP BY model, c
  HAVING count(*) FILTER (WHERE actual = c) > 0 OR count(*) FILTER (WHERE predicted = c) > 0
), m AS (
  SELECT model, label_int, support, tp,
         coalesce(tp / nullif(predicted_n, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall
  FROM cls
), f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m)
SELECT model, label_int::VARCHAR AS label, precision, recall, f1, support FROM f
UNION ALL SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f GROUP BY model
UNION ALL SELECT model, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f GROUP BY model
UNION ALL SELECT model, 'accuracy', NULL, NULL, coalesce(sum(tp) / nullif(sum(support), 0), 0.0), sum(support)::BIGINT
FROM f GROUP BY model"""

ROC_CURVE_SELECT = """SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT point::INTEGER, t, CASE WHEN N > 0 THEN cum_neg / N END, CASE WHEN P > 0 THEN cum_pos / P END
FROM match_counts"""

ROC_AUC_SELECT = """SELECT CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc FROM match_counts"""

BEST_THRESHOLD_SELECT = """SELECT threshold, tpr, fpr, j FROM (
  SELECT t AS threshold, cum_pos / P AS tpr, cum_neg / N AS fpr, cum_pos / P - cum_neg / N AS j FROM match_counts)
ORDER BY j DESC, threshold DESC LIMIT 1"""

PR_CURVE_SELECT = """SELECT t AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN P > 0 THEN cum_pos / P END AS recall FROM match_counts"""

AVERAGE_PRECISION_SELECT = """SELECT sum(CASE WHEN P > 0 THEN pos / P END * cum_pos / (cum_pos + cum_neg)) AS average_precision,
       max(P) / (max(P) + max(N)) AS baseline FROM match_counts"""

BRIER_SCORE_SELECT = """SELECT 'match' AS model, 1 AS class, avg(pow(match_score - match_quality, 2)) AS brier FROM scored
UNION ALL SELECT 'roi', class::INTEGER, avg(pow(score - label, 2)) FROM roi_long GROUP BY class
UNION ALL SELECT 'roi', NULL, avg(b) FROM (SELECT avg(pow(score - label, 2)) AS b FROM roi_long GROUP BY class)"""

_OVR_AUC = """ovr AS (
  SELECT class, CASE WHEN max(P) > 0 AND max(N) > 0
         THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM (SELECT *, sum(pos) OVER (PARTITION BY class ORDER BY t DESC) AS cum_pos,
               sum(pos) OVER (PARTITION BY class) AS P, sum(neg) OVER (PARTITION BY class) AS N
        FROM (SELECT class, score AS t, sum(label) AS pos, count(*) - sum(label) AS neg FROM roi_long GROUP BY 1, 2))
  GROUP BY class
)"""

OVR_ROC_SELECT = ", " + _OVR_AUC + """
SELECT class::INTEGER AS class, roc_auc FROM ovr UNION ALL SELECT NULL, avg(roc_auc) FROM ovr"""


def _calibration_sql(p: str, k: int) -> str:
    return "(" + " + ".join(f"({i / k!r}::DOUBLE < {p})::INT" for i in range(1, k)) + ")"


CALIBRATION_BINS_SELECT = """SELECT model, class::INTEGER AS class, bin::INTEGER AS bin, count(*) AS rows,
       avg(p) AS mean_score, avg(y) AS positive_share FROM (
  SELECT 'match' AS model, 1 AS class, {mb} AS bin, match_score AS p, match_quality::DOUBLE AS y FROM scored
  UNION ALL SELECT 'roi', class, {rb}, score, label::DOUBLE FROM roi_long)
GROUP BY ALL""".format(mb=_calibration_sql("match_score", 10), rb=_calibration_sql("score", 8))

SCORE_HISTOGRAM_SELECT = """, vals AS (
  SELECT 'match' AS model, match_quality AS actual, 1 AS prob_class, 30 AS nbins, match_score AS v FROM scored
  UNION ALL SELECT 'roi', roi_band, class, 20, score FROM roi_long
), rng AS (
  SELECT model, actual, prob_class, max(nbins) AS nbins,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals GROUP BY ALL
), rng2 AS (SELECT *, (hi - lo) / nbins AS w FROM rng),
binned AS (
  SELECT v.model, v.actual, v.prob_class, least(floor((v.v - r.lo) / r.w), r.nbins - 1)::INTEGER AS bin
  FROM vals v JOIN rng2 r USING (model, actual, prob_class)
)
SELECT r.model, r.actual::INTEGER AS actual, r.prob_class::INTEGER AS prob_class, b.bin::INTEGER AS bin,
       r.lo + b.bin * r.w AS lower, r.lo + (b.bin + 1) * r.w AS upper,
       (SELECT count(*) FROM binned x WHERE x.model = r.model AND x.actual = r.actual
          AND x.prob_class = r.prob_class AND x.bin = b.bin) AS rows
FROM rng2 r, LATERAL (SELECT range AS bin FROM range(r.nbins)) b"""

METRIC_GRADES_SELECT = """, v AS (
  SELECT 'match_roc_auc' AS metric, (SELECT CASE WHEN max(P) > 0 AND max(N) > 0
     THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END FROM match_counts) AS value
  UNION ALL SELECT 'match_brier', (SELECT avg(pow(match_score - match_quality, 2)) FROM scored)
  UNION ALL SELECT 'roi_mean_brier', (SELECT avg(b) FROM (SELECT avg(pow(score - label, 2)) AS b FROM roi_long GROUP BY class))
)
SELECT metric, value, CASE
  WHEN value IS NULL THEN NULL
  WHEN metric = 'match_roc_auc' THEN CASE WHEN value >= 0.85 THEN 'EXCELLENT' WHEN value >= 0.75 THEN 'GOOD'
                                         WHEN value >= 0.65 THEN 'FAIR' ELSE 'POOR' END
  WHEN metric = 'match_brier' THEN CASE WHEN value <= 0.1 THEN 'EXCELLENT' WHEN value <= 0.2 THEN 'GOOD'
                                       WHEN value <= 0.25 THEN 'FAIR' ELSE 'POOR' END
  ELSE CASE WHEN value <= 0.15 THEN 'EXCELLENT' WHEN value <= 0.25 THEN 'GOOD' ELSE 'FAIR' END END AS grade
FROM v"""

MATCH_EVAL_BY_NICHE_SELECT = """, na AS (
  SELECT niche, CASE WHEN max(P) > 0 AND max(N) > 0
         THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM (SELECT *, sum(pos) OVER (PARTITION BY niche ORDER BY t DESC) AS cum_pos,
               sum(pos) OVER (PARTITION BY niche) AS P, sum(neg) OVER (PARTITION BY niche) AS N
        FROM (SELECT niche, match_score AS t, sum(match_quality) AS pos, count(*) - sum(match_quality) AS neg
              FROM scored GROUP BY 1, 2))
  GROUP BY niche
)
SELECT s.niche, count(*) AS rows, count(*) FILTER (WHERE match_quality = 1) AS positives,
       avg((predicted_match = match_quality)::INT::DOUBLE) AS accuracy, max(na.roc_auc) AS roc_auc
FROM scored s LEFT JOIN na USING (niche) GROUP BY s.niche"""


def exact_quantiles(df: DataFrame, value: str, probs: list[float], groups: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position p * (n - 1) from 0), per group, NULLs ignored.

    Fully distributed: rows are counted per distinct value, the values get
    bucketed running totals (their rank ranges), and each distinct value
    checks itself against the two order statistics every p needs, so no
    group's values are ever gathered into one task.  Returns (groups, p,
    quantile)."""
    groups = groups or []
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    run = running_totals(counts, "_v", ["_cnt"], groups)
    # Values are ranked descending by the running sums: rows of value v hold
    # ascending 0-based ranks [n - cum(v), n - cum(v) + cnt(v) - 1].
    lo_rank = F.col("tot__cnt") - F.col("cum__cnt")
    hi_rank = lo_rank + F.col("_cnt") - 1
    ps = F.array(*[F.lit(float(p)) for p in probs])
    hits = run.select(*groups, "_v", lo_rank.alias("_lo"), hi_rank.alias("_hi"), "tot__cnt",
                      F.explode(ps).alias("p"))
    pos = F.col("p") * (F.col("tot__cnt") - 1)
    k0, k1 = F.floor(pos), F.ceil(pos)
    picked = hits.select(
        *groups, "p", pos.alias("_pos"), k0.alias("_k0"),
        F.when((k0 >= F.col("_lo")) & (k0 <= F.col("_hi")), F.col("_v")).alias("_a"),
        F.when((k1 >= F.col("_lo")) & (k1 <= F.col("_hi")), F.col("_v")).alias("_b"),
    ).filter(F.col("_a").isNotNull() | F.col("_b").isNotNull())
    agg = picked.groupBy(*groups, "p").agg(
        F.max("_a").alias("_a"), F.max("_b").alias("_b"), F.first("_pos").alias("_pos"), F.first("_k0").alias("_k0")
    )
    a, b = F.col("_a").cast("double"), F.col("_b").cast("double")
    return agg.select(*groups, "p", (a + (F.col("_pos") - F.col("_k0")) * (b - a)).alias("quantile"))
