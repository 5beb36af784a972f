"""Connected components of a link table, by alternating star contractions.

Every step is a join or an aggregate on node ids, so a node with millions of
links is split between tasks like any skewed join key.  Each round is written
to the shared checkpoint folder, which cuts the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import materialize


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node; root is the smallest id reachable.

    Links with a null end and links of a node to itself join nothing."""
    links = materialize(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = materialize(small, "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
