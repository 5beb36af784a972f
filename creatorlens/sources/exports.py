"""Exports of several tables that replace each other as a whole.

An export has a numbered folder of its own and counts once all its tables are
written.  Readers take the newest one that counts, so they see either the earlier
export or the new one, never a mixture, also while a new one is being written or after
its job was stopped.  Earlier exports stay until the owner of the folder removes them.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creatorlens.sources import sinks

#: Rows in a file: one task reads a file.
ROWS_PER_FILE = 500_000
_DONE = "contents"


def _numbers(folders: list[str]) -> list[int]:
    return sorted(int(re.search("/export=([0-9]+)", folder)[1]) for folder in folders)


def write_export(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write the tables as CSV below ``folder`` and make them the current export."""
    path = os.path.join(folder, f"export={max(_numbers(sinks.finished(spark, f'{folder}/export=*', mark=None)), default=0) + 1:06d}")
    for name, table in tables.items():
        sinks.write_csv(table, os.path.join(path, name), rows_per_file=ROWS_PER_FILE)
    sinks.write_document(spark, {name: table.columns for name, table in tables.items()}, os.path.join(path, _DONE))
    return path


def current_export(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete export, None if there is none."""
    numbers = _numbers(sinks.finished(spark, f"{folder}/export=*/{_DONE}"))
    return os.path.join(folder, f"export={numbers[-1]:06d}") if numbers else None


def read_export(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """A table of the current export, with every value as it was written."""
    path = current_export(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete export below {folder}")
    return sinks.read_csv(spark, os.path.join(path, name), schema)
