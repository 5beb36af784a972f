"""Category vocabulary: the four text features as ordinal codes.

Each category value is numbered by its position among the sorted distinct
values of its column (code-point order, from 0).  Trees then treat the codes
as plain numbers.  Unseen values and NULL get code 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.features import CATEGORICAL_FEATURES, FEATURE_ORDER


def vocabulary(features: DataFrame, columns: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (column, value) with its 0-based code."""
    long = features.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("cv")
    ).select("cv.*").filter(F.col("value").isNotNull()).distinct()
    # One window partition per category column; each holds only that
    # column's distinct values.
    w = Window.partitionBy("column").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode(features: DataFrame, vocab: DataFrame, columns: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each category column by its code (double); unseen or NULL gives 0.

    The joins carry no broadcast hint: adaptive execution measures the
    vocabulary at run time and broadcasts it only when it is small, falling
    back to a shuffled join otherwise."""
    small = vocab
    out = features
    for c in columns:
        codes = small.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(codes, out[c] == codes[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(0)).cast("double")).drop(f"_v_{c}", f"_c_{c}")
    return out


def numeric_features(encoded: DataFrame, order: tuple[str, ...] = FEATURE_ORDER) -> DataFrame:
    """Cast every model feature to double, NULL as 0."""
    return encoded.select(
        *[c for c in encoded.columns if c not in order],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in order],
    )


VOCABULARY_SELECT = """SELECT column_name AS "column", value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM (SELECT DISTINCT column_name, value FROM (
  SELECT 'country' AS column_name, country AS value FROM creators
  UNION ALL SELECT 'niche', niche FROM creators
  UNION ALL SELECT 'size_band', size_band FROM creators
  UNION ALL SELECT 'er_band', er_band FROM creators) WHERE value IS NOT NULL)"""


# DuckDB: the encoded features of relation `creators` in long form
# `enc_long(channel_id, feature, val)`, categories replaced by their codes.
ENCODED_LONG_CTE = """
vocab AS (""" + VOCABULARY_SELECT + """),
enc AS (
  SELECT c.* REPLACE (
           coalesce((SELECT code FROM vocab v WHERE v."column" = 'country' AND v.value = c.country), 0) AS country,
           coalesce((SELECT code FROM vocab v WHERE v."column" = 'niche' AND v.value = c.niche), 0) AS niche,
           coalesce((SELECT code FROM vocab v WHERE v."column" = 'size_band' AND v.value = c.size_band), 0) AS size_band,
           coalesce((SELECT code FROM vocab v WHERE v."column" = 'er_band' AND v.value = c.er_band), 0) AS er_band)
  FROM creators c
),
enc_long AS (
  UNPIVOT (SELECT channel_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_ORDER) + """ FROM enc)
  ON COLUMNS(* EXCLUDE (channel_id)) INTO NAME feature VALUE val
)"""
