"""Writers for the tables and reports the jobs produce."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet and return its path.  By default an existing
    path is an error: jobs never replace data they did not just create."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


#: Quotes inside values are doubled, outer white space is kept, and timestamps keep their microseconds.
_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_NESTED = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 0) -> str:
    """Write a table as CSV files that each start with a header line.

    Null is written as nothing and empty text as two quotes; array, map and struct
    columns are written as JSON text.  ``rows_per_file`` bounds the files, as a file with
    line breaks inside values is read by one task (0: no bound).  In a table with a
    single column, nulls are blank lines, which readers skip."""
    cols = [F.to_json(f.name).alias(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode(mode).options(**_CSV, maxRecordsPerFile=rows_per_file).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_csv`` wrote, with every value as it was."""
    flat = StructType([StructField(f.name, StringType() if isinstance(f.dataType, _NESTED) else f.dataType) for f in schema])
    # Only nothing at all is null: no text can equal this name.
    rows = spark.read.schema(flat).options(**_CSV, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex).csv(path)
    return rows.select(*(F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name)
                         for f in schema))


def write_document(spark: SparkSession, document: dict, path: str) -> str:
    """Write one nested report document as a single JSON record."""
    spark.createDataFrame([(json.dumps(document, default=str),)], "doc string") \
        .coalesce(1).write.mode("errorifexists").text(path)
    return path


def finished(spark: SparkSession, pattern: str, mark: str | None = "_SUCCESS") -> list[str]:
    """The folders matching ``pattern`` whose writer finished its job; all of them
    without a ``mark``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/{mark}" if mark else pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted((file.getPath().getParent() if mark else file.getPath()).toString() for file in found or [])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was fully written at ``path``: files of a stopped write don't count."""
    return bool(finished(spark, path))


def read_once(spark: SparkSession, path: str, schema=None, each: str = "") -> DataFrame | None:
    """The table that ``write_once`` left at ``path``, None if no attempt finished.

    With ``each`` (a pattern such as ``batch=*``) the tables in all matching
    subfolders are read as one, with the subfolder's value as a column."""
    first = {}
    for attempt in finished(spark, os.path.join(path, each, "attempt=*")):
        first.setdefault(os.path.dirname(attempt), attempt)
    if not first:
        return None
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema is not None else reader).parquet(*first.values()).drop("attempt")


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` at ``path`` unless an earlier attempt of the same step
    finished, and return the stored table.

    Every attempt has a subfolder of its own and counts only once its job is
    committed, so a stop at any point leaves nothing that blocks or completes a
    replay."""
    done = read_once(df.sparkSession, path)
    if done is None:
        write_parquet(df, os.path.join(path, f"attempt={uuid.uuid4().hex}"), partition_by=partition_by)
        done = read_once(df.sparkSession, path)
    return done
