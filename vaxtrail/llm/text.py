"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.session import checkpoint_root

# ASCII white space separates words; nothing else does.
WHITE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """A column name that the rows do not have yet: ``name``, with underscores if need be."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def words(text: Column) -> Column:
    """The words of a text, between runs of ASCII white space; none for null."""
    # Without white space at the ends, the cut leaves no empty words.
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE))


def joined_hashes(left: Column, right: Column, shift: int, count: Column) -> Column:
    """Hashes of neighbours: element i of ``left`` with element i + ``shift`` of ``right``."""
    keep = F.greatest(count, F.lit(0))
    return F.zip_with(F.slice(left, 1, keep), F.slice(right, shift + 1, keep), lambda a, b: F.xxhash64(a, b))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, to bound what a task holds in Python."""
    for batch in batches:
        for offset in range(0, batch.num_rows, rows):
            yield batch.slice(offset, rows)
        pa.default_memory_pool().release_unused()


def byte_texts(column: pa.Array) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; null becomes empty.

    ``bytes.split`` and ``bytes.lower`` use ASCII rules only, which is what
    the operators' definition of a word asks for.
    """
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


# Keys that are sent to every task, at most; more are joined by shuffling.
MAX_BROADCAST = 1_000_000


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows whose key is not among the dropped ones; rows with a null key stay.

    ``dropped`` is computed once, as its size decides how it is joined.
    """
    checkpoint_root(rows.sparkSession)
    dropped = dropped.select(key).distinct().checkpoint()
    few = dropped.count() <= MAX_BROADCAST
    return rows.join(F.broadcast(dropped) if few else dropped, key, "left_anti").select(rows.columns)
