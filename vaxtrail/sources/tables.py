"""Table sources: the twelve raw programme tables as lazy DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaxtrail.schema import TABLES


def table_scan(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one stored table with its declared schema.

    ``source`` is a folder holding ``<table>.parquet`` (a file or a folder of
    part files).  The declared schema avoids inference and lets Catalyst push
    filters and column pruning into the Parquet scan.
    """
    spec = TABLES.get(table)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.raw_ddl)
    return reader.parquet(os.path.join(source, f"{table}.parquet"))


class Tables:
    """Named access to the programme tables, read lazily from one folder.

    Frames may also be supplied directly (``Tables.from_frames``), which is how
    tests feed small hand-built tables through the same analyses.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def has(self, name: str) -> bool:
        """Whether a frame was supplied under ``name`` (derived tables such as stored dose facts)."""
        return name in self._frames

    def with_frame(self, name: str, frame: DataFrame) -> "Tables":
        """A copy that also serves ``frame`` under ``name``."""
        return Tables(self.spark, self.source, {**self._frames, name: frame})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = table_scan(self.spark, self.source, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]


def tables_of(spark: SparkSession, source) -> Tables:
    """Accept either a folder path or an existing ``Tables``."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
