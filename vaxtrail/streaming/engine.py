"""Running a table as a stream, and idempotent per-micro-batch table maintenance.

Every stream keeps its progress in a checkpoint folder below the session's
shared checkpoint folder, so a stopped job resumes where it left off.  Its
outputs are maintained so that replaying a micro-batch (after a crash
between writing and committing) changes nothing:

* new distinct rows are found by an anti join with the rows already
  written by *earlier* batches, and are written to a folder named by the
  batch id; a replayed batch whose folder was already committed writes
  nothing (Spark only publishes a write's files when the write commits);
* aggregates are recomputed only for the dates a batch touched, from the rows
  written so far, and written under the batch id; readers take each date's
  rows from the newest batch that wrote it.

Nothing is ever overwritten or deleted.  A batch looks at what earlier ones
wrote, so batches are cut by volume: a table of many small files costs no more
than one of a few large ones.  Rows are not put in a folder per date, which
would make a file for every date in every task.

Why not a native streaming aggregation: in append mode a day's count is
emitted only once the watermark passes it, so the last days
would never be written when the input stops; update mode needs a sink that
can upsert, which plain Parquet cannot; and distinct-person counts would need
a second de-duplication per measure.  Replacing touched dates gives an
always-current table with the same exactly-once guarantee.  The plain
de-duplication stream does use Spark's stateful ``dropDuplicates`` with a
watermark and the file sink.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.operators.relational import latest_per_key
from vaxtrail.schema import TABLES
from vaxtrail.session import committed_folders, is_folder, scratch_path

# Files that one micro-batch takes, in bytes, unless their number is given.
BATCH_BYTES = 1 << 30


def stream_paths(spark: SparkSession, name: str, source: str) -> dict[str, str]:
    """Stable folders of one streaming job over one source: progress, rows, results."""
    key = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    base = scratch_path(spark, "table_streams", name, tag)
    return {
        "base": base,
        "checkpoint": os.path.join(base, "checkpoint"),
        "rows": os.path.join(base, "rows"),
        "result": os.path.join(base, "result"),
    }


def read_table_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a stream, files in arrival order.

    The table may be one file or a folder that new files arrive in; each
    micro-batch takes the next new files, ``BATCH_BYTES`` of them or at most
    ``files_per_trigger``, and reads their rows in stored order.  The jobs'
    results do not depend on it.
    """
    path = os.path.join(source, f"{table}.parquet")
    reader = spark.readStream.schema(TABLES[table].raw_ddl)
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source)


def run_until_caught_up(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``process`` and stop; resumable."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all completely written micro-batches at ``path``, or None before the first."""
    folders = committed_folders(spark, os.path.join(path, "batch_id=*", "attempt=*"))
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).drop("attempt")


def append_new_distinct(
    batch: DataFrame,
    batch_id: int,
    rows_path: str,
    keys: Sequence[str],
    date: str,
) -> DataFrame:
    """Write the batch's rows not yet written by earlier batches; return the dates that got new rows.

    Rows are compared on ``keys`` with null equal to null.  Only earlier rows
    of the batch's dates are compared.  The returned dates are read from what was
    written, so a replayed batch returns the same ones.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    written = committed_rows(spark, rows_path)
    if written is not None:
        earlier = (
            written.filter(F.col("batch_id") < batch_id)
            .join(batch.select(date).distinct(), date, "left_semi")
            .select(*keys)
        )
        cond = [fresh[k].eqNullSafe(earlier[k]) for k in keys]
        fresh = fresh.join(earlier, cond, "left_anti")
    write_batch(fresh, rows_path, batch_id)
    return committed_rows(spark, rows_path).filter(F.col("batch_id") == batch_id).select(date).distinct()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows unless an earlier attempt completed.

    Every attempt has a folder of its own; readers skip those that were left
    half-written.
    """
    target = os.path.join(path, f"batch_id={batch_id}")
    if committed_folders(df.sparkSession, os.path.join(target, "attempt=*")):
        return
    df.write.mode("append").parquet(os.path.join(target, f"attempt={uuid.uuid4().hex}"))


def rows_in(spark: SparkSession, rows_path: str, touched: DataFrame, date: str) -> DataFrame:
    """All rows written so far for the touched dates."""
    return committed_rows(spark, rows_path).join(touched, date, "left_semi").drop("batch_id")


def read_result(spark: SparkSession, path: str, schema: str, date: str | None = None) -> DataFrame:
    """The maintained result table, or an empty frame before the first batch.

    With ``date``, every date's rows come from the newest batch that wrote it
    (a grouped maximum joined back).
    """
    rows = committed_rows(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    if date is None:
        return rows.drop("batch_id")
    return latest_per_key(rows, [date], "batch_id").drop("batch_id")
