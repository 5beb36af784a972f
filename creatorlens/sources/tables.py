"""Explicit schemas and readers for the creator tables.

Every table is read with a declared schema so that a drifted file fails
loudly instead of silently changing types, and so that Parquet scans prune to
the columns a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SEED_ROWS = _schema(
    ("channelid", StringType()),
    ("title", StringType()),
    ("country", StringType()),
    ("publishedat", StringType()),
    ("subscribercount", StringType()),
    ("viewcount", StringType()),
    ("videocount", StringType()),
    ("source_file", StringType()),
    ("line_no", IntegerType()),
)

CHANNELS = _schema(
    ("channel_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("custom_url", StringType()),
    ("country", StringType()),
    ("created_at", StringType()),
    ("subscriber_count", LongType()),
    ("total_views", LongType()),
    ("video_count", LongType()),
    ("hidden_subscriber_count", BooleanType()),
    ("keywords", StringType()),
    ("collected_at", TimestampType()),
    ("niche", StringType()),
)

VIDEOS = _schema(
    ("video_id", StringType()),
    ("channel_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("published_at", StringType()),
    ("category_id", StringType()),
    ("tags", ArrayType(StringType())),
    ("duration", StringType()),
    ("definition", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
    ("comment_count", LongType()),
    ("collected_at", TimestampType()),
)

CHANNEL_PAYLOADS = _schema(
    ("fetch_id", LongType()),
    ("requested", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

VIDEO_PAYLOADS = _schema(
    ("fetch_id", LongType()),
    ("channel_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

CAMPAIGNS = _schema(
    ("campaign_id", StringType()),
    ("niche", StringType()),
    ("sizes", ArrayType(StringType())),
    ("min_er_pct", DoubleType()),
    ("min_subs", LongType()),
    ("top_n", IntegerType()),
)

SHORTLISTS = _schema(
    ("shortlist_id", StringType()),
    ("position", IntegerType()),
    ("title", StringType()),
)

TREE_NODES = _schema(
    ("model", StringType()),
    ("class", IntegerType()),
    ("tree", IntegerType()),
    ("node", IntegerType()),
    ("feature", StringType()),
    ("threshold", DoubleType()),
    ("left", IntegerType()),
    ("right", IntegerType()),
    ("cover", LongType()),
    ("gain", DoubleType()),
    ("log_odds", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "seed_rows": SEED_ROWS,
    "channels": CHANNELS,
    "videos": VIDEOS,
    "channel_payloads": CHANNEL_PAYLOADS,
    "video_payloads": VIDEO_PAYLOADS,
    "campaigns": CAMPAIGNS,
    "shortlists": SHORTLISTS,
    "tree_nodes": TREE_NODES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
