"""Top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], item: str, k: int = 3, name: str = "count") -> DataFrame:
    """The ``k`` most frequent items in each group, ties broken by item.

    Counting is a partial aggregate; the rank window then runs over one row
    per (group, item), and Spark adds a per-partition group limit before the
    window's shuffle.  Output: group columns, item, count, rank (1..k).
    """
    counted = df.groupBy(*group, item).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(*group).orderBy(F.desc(name), F.asc(item))
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a gapless 1-based ``rank`` column.

    ``orderBy().limit()`` becomes a per-partition take-ordered step, so only
    ``k`` rows per partition cross the network.
    """
    limited = df.orderBy(*order).limit(k)
    # Numbers only the k rows kept by the limit, so one partition suffices.
    w = Window.orderBy(*order)
    return limited.withColumn("rank", F.row_number().over(w).cast("int"))
