"""CSV export of the creator tables for tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators.snapshots import current_channels, latest_per_key
from creatorlens.plans.features import stored_creators
from creatorlens.session import run_folder
from creatorlens.sources.exports import read_export, write_export
from creatorlens.sources.tables import read_table


def creator_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the latest snapshot of every channel and video and the creator feature
    table, in place of the export that ``folder`` held before, and return the creators
    as read back from the files."""
    folder = folder or run_folder(spark, "csv_export")
    creators = stored_creators(spark, root)
    write_export(spark, folder, {
        "channels": current_channels(read_table(spark, root, "channels")),
        "videos": latest_per_key(read_table(spark, root, "videos"), "video_id"),
        "creators": creators,
    })
    return read_export(spark, folder, "creators", creators.schema)
