"""Boosted-tree ensembles held as a node table, and scoring with them.

A node table has one row per tree node: ``model`` ('match' or 'roi'),
``class`` (the class a tree votes for), ``tree``, ``node`` (0 is the root),
and either a split (``feature``, ``threshold``, ``left``, ``right``, ``gain``)
or a leaf ``log_odds``; ``cover`` counts training rows reaching the node.
A row goes left when its feature value is ``<= threshold``.

Scoring is one narrow ``mapInPandas`` over Arrow batches that routes rows
through NumPy arrays of the trees and sums leaf values per (model, class);
probabilities and classes are then plain column expressions.  The node table is a
model, not data; it is collected only after its size is checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creatorlens.session import ship_package

# Bound on a node table brought to the driver and shipped with the plan.
MAX_MODEL_NODES = 2_000_000

MATCH = "match"
ROI = "roi"
ROI_CLASSES = (0, 1, 2)


@dataclass
class Tree:
    """One tree as parallel arrays indexed by node id."""
    feature: list          # feature name per node, None for leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray      # leaf log-odds, 0 for splits
    order: list = field(default_factory=list)  # split nodes, parents before children

    def __post_init__(self):
        if not self.order:
            queue, seen, visited = [0], [], set()
            while queue:
                i = queue.pop(0)
                if i in visited or not 0 <= i < len(self.feature):
                    continue
                visited.add(i)
                if self.feature[i] is not None:
                    seen.append(i)
                    queue += [int(self.left[i]), int(self.right[i])]
            self.order = seen

    def is_leaf(self, i: int) -> bool:
        return self.feature[i] is None


@dataclass
class Ensemble:
    """Trees grouped by (model, class)."""
    trees: dict = field(default_factory=dict)

    def groups(self):
        return sorted(self.trees)

    def features(self) -> set[str]:
        return {f for ts in self.trees.values() for t in ts for f in t.feature if f is not None}

    def node_count(self) -> int:
        return sum(len(t.feature) for ts in self.trees.values() for t in ts)


def collect_ensemble(nodes: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> Ensemble:
    """Bring a node table to the driver, refusing one larger than
    ``max_nodes`` (the bounded collect itself is the size check)."""
    pdf = nodes.select(
        "model", "class", "tree", "node", "feature", "threshold", "left", "right", "cover", "log_odds"
    ).limit(max_nodes + 1).toPandas()
    if len(pdf) > max_nodes:
        raise ValueError(f"tree table has more than the {max_nodes} nodes a model may hold")
    return ensemble_from_pandas(pdf)


def ensemble_from_pandas(pdf) -> Ensemble:
    ens = Ensemble()
    pdf = pdf.sort_values(["model", "class", "tree", "node"])
    for (model, cls), grp in pdf.groupby(["model", "class"], sort=True):
        trees = []
        for _, t in grp.groupby("tree", sort=True):
            # One extra slot past the last node: a leaf worth 0 that stands in
            # for a missing child, so a malformed tree adds nothing on that path.
            dead_end = int(t["node"].max()) + 1
            size = dead_end + 1
            feature = [None] * size
            threshold = np.zeros(size)
            left = np.full(size, -1, dtype=np.int64)
            right = np.full(size, -1, dtype=np.int64)
            cover = np.zeros(size)
            value = np.zeros(size)
            for r in t.itertuples(index=False):
                i = int(r.node)
                if isinstance(r.feature, str):
                    feature[i] = r.feature
                    threshold[i] = np.nan if pd.isna(r.threshold) else float(r.threshold)
                    left[i] = dead_end if pd.isna(r.left) else int(r.left)
                    right[i] = dead_end if pd.isna(r.right) else int(r.right)
                else:
                    # A node without a split feature is a leaf; a missing value counts 0.
                    value[i] = 0.0 if pd.isna(r.log_odds) else float(r.log_odds)
                cover[i] = 0.0 if pd.isna(r.cover) else float(r.cover)
            trees.append(Tree(feature, threshold, left, right, cover, value))
        ens.trees[(str(model), int(cls))] = trees
    return ens


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def raw_scores(frame: DataFrame, ens: Ensemble, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one log-odds column per (model, class), named
    ``lo_<model>_<class>``.

    The trees go to the executors once, as a broadcast of the size-checked
    model, and each Arrow batch of rows is routed through all trees with
    NumPy, one vectorised comparison per tree node.  This is a narrow map with
    no shuffle.  (Nested CASE WHEN of a real ensemble outgrows the JVM code
    generator's method limit and falls back after a costly failed compile;
    SQL higher-order functions over node arrays run interpreted at several
    microseconds per step.)"""
    spark = frame.sparkSession
    ship_package(spark)
    feats = sorted(ens.features())
    groups = ens.groups()
    model = spark.sparkContext.broadcast(ens)
    schema = StructType(
        [frame.schema[c] for c in keep]
        + [StructField(f"lo_{g[0]}_{g[1]}", DoubleType(), True) for g in groups]
    )

    def run(batches):
        trees = model.value.trees
        for pdf in batches:
            x = {f: pdf[f].to_numpy(dtype=float, na_value=np.nan) for f in feats}
            out = pdf[keep].copy()
            n = len(pdf)
            for g in groups:
                total = np.zeros(n)
                for t in trees[g]:
                    total += evaluate_tree(t, x, n)
                out[f"lo_{g[0]}_{g[1]}"] = total
            yield out

    cols = list(dict.fromkeys(keep + feats))
    return frame.select(*cols).mapInPandas(run, schema)


def tree_depth(tree: Tree, node: int = 0) -> int:
    if tree.is_leaf(node):
        return 0
    return 1 + max(tree_depth(tree, int(tree.left[node])), tree_depth(tree, int(tree.right[node])))


def evaluate_tree(tree: Tree, x: dict, n: int) -> np.ndarray:
    """Leaf value reached by each of ``n`` rows (NaN goes right, like NULL)."""
    node = np.zeros(n, dtype=np.int64)
    for nid in tree.order:
        # Parents come before children, so one pass moves every row from the
        # root down to its leaf.
        f = tree.feature[nid]
        rows = node == nid
        if rows.any():
            node[rows] = np.where(x[f][rows] <= tree.threshold[nid], tree.left[nid], tree.right[nid])
    return tree.value[node]


def score_frame(frame: DataFrame, ens: Ensemble, keep: list[str] | None = None) -> DataFrame:
    """Match and ROI predictions for every row of an encoded feature frame.

    match_score = sigmoid(match log-odds), predicted_match = score >= 0.5;
    roi_probs = per-class sigmoids divided by their sum; predicted_roi_band
    is the index of the largest probability, the lowest index on a tie."""
    keep = keep or ["channel_id"]
    raw = raw_scores(frame, ens, keep)
    out = [F.col(c) for c in keep]
    if (MATCH, 1) in ens.trees:
        lo = F.col(f"lo_{MATCH}_1")
        out += [
            lo.alias("match_log_odds"),
            sigmoid(lo).alias("match_score"),
            (sigmoid(lo) >= 0.5).cast("int").alias("predicted_match"),
        ]
    if all((ROI, c) in ens.trees for c in ROI_CLASSES):
        q = [sigmoid(F.col(f"lo_{ROI}_{c}")) for c in ROI_CLASSES]
        total = q[0] + q[1] + q[2]
        probs = F.array(*[qc / total for qc in q])
        out.append(probs.alias("roi_probs"))
    scored = raw.select(*out)
    if "roi_probs" in scored.columns:
        p = F.col("roi_probs")
        scored = scored.withColumn(
            "predicted_roi_band", (F.array_position(p, F.array_max(p)) - 1).cast("int")
        )
    return scored


SCORE_COLUMNS = ("channel_id", "match_log_odds", "match_score", "predicted_match", "roi_probs", "predicted_roi_band")


def gain_importance(nodes: DataFrame, feature_names: tuple[str, ...]) -> DataFrame:
    """Total split gain per (model, feature) over all trees (ROI: all classes),
    unused features included with 0, ranked by gain descending then name."""
    gains = (
        nodes.filter(F.col("feature").isNotNull())
        .groupBy("model", "feature").agg(F.sum(F.coalesce("gain", F.lit(0.0))).alias("gain"))
    )
    names = F.array(*[F.lit(f) for f in feature_names])
    grid = nodes.select("model").distinct().select("model", F.explode(names).alias("feature"))
    joined = grid.join(gains, ["model", "feature"], "left").select(
        "model", "feature", F.coalesce("gain", F.lit(0.0)).alias("gain")
    )
    w = Window.partitionBy("model").orderBy(F.col("gain").desc(), F.col("feature").asc())
    return joined.withColumn("rank", F.row_number().over(w).cast("int"))


# DuckDB oracle: a recursive walk of every (creator, tree) from the root over a
# relation `enc_long(channel_id, feature, val)` of encoded feature values.
TREE_WALK_CTE = """
walk(channel_id, model, class, tree, node) AS (
  SELECT c.channel_id, t.model, t.class, t.tree, 0
  FROM (SELECT DISTINCT channel_id FROM enc_long) c
  CROSS JOIN (SELECT DISTINCT model, class, tree FROM tree_nodes) t
  UNION ALL
  SELECT w.channel_id, w.model, w.class, w.tree,
         CASE WHEN l.val <= n.threshold THEN n."left" ELSE n."right" END
  FROM walk w
  JOIN tree_nodes n ON n.model = w.model AND n.class = w.class AND n.tree = w.tree AND n.node = w.node
  JOIN enc_long l ON l.channel_id = w.channel_id AND l.feature = n.feature
  WHERE n.feature IS NOT NULL
),
leaf_sums AS (
  SELECT w.channel_id, w.model, w.class,
         list_sum(list(coalesce(n.log_odds, 0.0) ORDER BY w.tree)) AS lo
  FROM walk w JOIN tree_nodes n
    ON n.model = w.model AND n.class = w.class AND n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL
  GROUP BY ALL
),
scores AS (
  SELECT channel_id, m AS match_log_odds, 1 / (1 + exp(-m)) AS match_score,
         CASE WHEN 1 / (1 + exp(-m)) >= 0.5 THEN 1 ELSE 0 END AS predicted_match,
         [q0 / (q0 + q1 + q2), q1 / (q0 + q1 + q2), q2 / (q0 + q1 + q2)] AS roi_probs,
         (CASE WHEN q0 >= q1 AND q0 >= q2 THEN 0 WHEN q1 >= q2 THEN 1 ELSE 2 END) AS predicted_roi_band
  FROM (
    SELECT channel_id,
           sum(lo) FILTER (WHERE model = 'match') AS m,
           1 / (1 + exp(-sum(lo) FILTER (WHERE model = 'roi' AND class = 0))) AS q0,
           1 / (1 + exp(-sum(lo) FILTER (WHERE model = 'roi' AND class = 1))) AS q1,
           1 / (1 + exp(-sum(lo) FILTER (WHERE model = 'roi' AND class = 2))) AS q2
    FROM leaf_sums GROUP BY channel_id)
)"""
