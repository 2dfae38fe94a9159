"""Table sinks: versioned replacement, append, typed empty tables and named views.

Writers never delete: replacing a table writes a new ``version=<id>``
folder below its path, and readers take the newest version.  Earlier
versions stay until an operator removes them, so a failed or concurrent
write can never destroy the table a reader is using.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vaxtrail.session import committed_folders

VERSION = "version"


def new_version_id() -> str:
    """A version id that sorts by creation time (UTC), with a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version of the table at ``path`` and return that version.

    This is how a table is replaced (rows and schema): the new version
    becomes the current one; nothing is deleted.
    """
    target = os.path.join(path, f"{VERSION}={new_version_id()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a versioned table, with that version's own columns."""
    versions = committed_folders(spark, os.path.join(path, f"{VERSION}=*"))
    if not versions:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(versions[-1])


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``, matching columns by name."""
    spark = df.sparkSession
    try:
        existing_cols = spark.read.parquet(path).columns
    except Exception:
        existing_cols = None
    if existing_cols is not None:
        df = df.select(*existing_cols)
    df.write.mode("append").parquet(path)


def recreate_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Make an empty table with ``schema`` the current version at ``path``."""
    return write_version(spark.createDataFrame([], schema), path)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` (replacing any) for SQL use."""
    df.createOrReplaceTempView(name)
    return df
