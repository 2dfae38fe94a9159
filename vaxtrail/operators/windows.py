"""Order-dependent operators: running totals, first events and row ordinals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order: str, col: str, partition: Sequence[str] = (), name: str = "running") -> DataFrame:
    """Cumulative total of ``col`` in ``order`` within each partition.

    Apply it to data already reduced to one row per (partition, order) value;
    the window then sorts small aggregated rows, not raw events.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def first_n_events(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    n: int = 2,
    overflow: str = "error",
) -> DataFrame:
    """The first ``n`` events of each key as one row of numbered struct columns.

    ``events`` must hold distinct rows whose ``order`` columns give a strict
    order within a key.  Output: ``key``, ``count`` (of the events taken) and
    ``e1`` .. ``en``, structs of ``order + payload`` (null when absent).

    The events are read once.  The limit on their number is applied before
    the shuffle too, so a key that holds very many events sends only its
    first few from each task.  With ``overflow="error"`` the job fails when a
    key has more than ``n`` events; with ``"ignore"`` later events are dropped.
    """
    if overflow not in ("error", "ignore"):
        raise ValueError("overflow must be 'error' or 'ignore'")
    fields = list(order) + [c for c in payload if c not in order]
    by_order = Window.partitionBy(key).orderBy(*order)
    taken = n if overflow == "ignore" else n + 1
    ranked = events.select(key, *fields).withColumn("__n", F.row_number().over(by_order)).where(F.col("__n") <= taken)
    if overflow == "error":
        too_many = F.raise_error(F.concat(F.lit(f"more than {n} events for key "), F.col(key).cast("string")))
        ranked = ranked.where(F.when(F.col("__n") > n, too_many).otherwise(F.lit(True)))
    picks = [F.max(F.when(F.col("__n") == k, F.struct(*fields))).alias(f"e{k}") for k in range(1, n + 1)]
    return ranked.groupBy(key).agg(F.count(F.lit(1)).alias("count"), *picks)


def row_ordinal(df: DataFrame, order: str, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add a zero-based ordinal: the number of rows whose ``order`` value is smaller.

    The rows are range-partitioned on ``order`` and sorted within each
    partition, so every task numbers a contiguous slice locally.  The only
    global step is the running sum of the per-partition counts, whose size is
    the number of partitions.  The result does not depend on how the input
    is split or ordered.  ``order`` values must be distinct.
    """
    from vaxtrail.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the row's position within the (sorted) partition in the lower 33.
    ranged = (
        df.repartitionByRange(n, F.col(order))
        .sortWithinPartitions(order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.col("__part").cast("long"), 33))
    )
    # Checkpoint the split so the counts and the rows see the same partitions,
    # also when a lost task is recomputed.
    ranged = ranged.checkpoint(eager=True)
    offsets = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__count"))
    # One row per partition, so the running sum over all of them is tiny.
    offsets = offsets.withColumn(
        "__offset",
        F.sum("__count").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition: its size is bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "__part")
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop("__part", "__local", "__offset")
