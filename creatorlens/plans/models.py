"""Jobs that score creators with a stored tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import encoding, ensemble
from creatorlens.operators.features import CREATOR_FEATURES_CTE, FEATURE_ORDER
from creatorlens.plans.features import creator_table, stored_creators
from creatorlens.session import materialize, materialize_versioned
from creatorlens.sources.tables import read_table, table_path


def tree_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_nodes")


def fixed_ensemble(spark: SparkSession, root: str) -> ensemble.Ensemble:
    return ensemble.collect_ensemble(tree_table(spark, root))


def stored_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The category vocabulary of the whole creator table, materialised once
    per version of the inputs (one pass instead of one per category)."""
    inputs = [table_path(root, "channels"), table_path(root, "videos")]
    return materialize_versioned(spark, lambda: encoding.vocabulary(stored_creators(spark, root)), "vocabulary", inputs)


def encoded_creators(spark: SparkSession, root: str, creators: DataFrame | None = None,
                     vocab: DataFrame | None = None, full: DataFrame | None = None) -> DataFrame:
    """Creator features with categories coded and every feature a double.

    The vocabulary comes from the whole creator table (``full`` when given,
    else the stored table), so a filtered subset is coded exactly like the
    table."""
    if vocab is None:
        vocab = stored_vocabulary(spark, root) if full is None else materialize(encoding.vocabulary(full), "vocabulary")
    if creators is None:
        creators = full if full is not None else stored_creators(spark, root)
    return encoding.numeric_features(encoding.encode(creators, vocab))


def scored_creators(spark: SparkSession, root: str, creators: DataFrame | None = None,
                    ens: ensemble.Ensemble | None = None, keep: list[str] | None = None,
                    full: DataFrame | None = None) -> DataFrame:
    """Creators scored with the stored ensemble (see ``score_creators``);
    ``keep`` lists input columns carried through (default channel_id);
    ``full`` is the whole creator table the vocabulary comes from."""
    ens = ens or fixed_ensemble(spark, root)
    return ensemble.score_frame(encoded_creators(spark, root, creators, full=full), ens, keep)


def score_creators(spark: SparkSession, root: str) -> DataFrame:
    """Match probability and class, ROI class probabilities and band per creator."""
    creators = stored_creators(spark, root)
    return scored_creators(spark, root, creators).select(*ensemble.SCORE_COLUMNS)


def gain_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 24 features ranked by total split gain per model."""
    return ensemble.gain_importance(tree_table(spark, root), FEATURE_ORDER).select("model", "feature", "gain", "rank")


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """The category vocabulary of the creator feature table."""
    return encoding.vocabulary(stored_creators(spark, root))


# DuckDB prefix defining `creators`, `vocab`, `enc_long`, `walk` and `scores`.
SCORED_CREATORS_CTE_SQL = (
    "WITH RECURSIVE" + CREATOR_FEATURES_CTE + "," + encoding.ENCODED_LONG_CTE + ","
    + ensemble.TREE_WALK_CTE + "\n"
)

SCORE_CREATORS_SQL = SCORED_CREATORS_CTE_SQL + "SELECT " + ", ".join(ensemble.SCORE_COLUMNS) + " FROM scores"

GAIN_IMPORTANCE_SQL = """
SELECT model, feature, gain, row_number() OVER (PARTITION BY model ORDER BY gain DESC, feature ASC)::INTEGER AS rank
FROM (
  SELECT m.model, f.feature, coalesce(sum(t.gain), 0.0) AS gain
  FROM (SELECT DISTINCT model FROM tree_nodes) m
  CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{c}'" for c in FEATURE_ORDER) + """]) AS feature) f
  LEFT JOIN tree_nodes t ON t.model = m.model AND t.feature = f.feature
  GROUP BY ALL)"""

ENCODE_FEATURES_SQL = "WITH" + CREATOR_FEATURES_CTE + "\n" + encoding.VOCABULARY_SELECT
