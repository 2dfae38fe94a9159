"""Join and filter operators that the analyses share.

Single Spark calls (``select``, ``filter``, ``join(..., "left_semi")`` and
so on) are used directly in the analyses; only patterns with a decision in
them live here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding each key's greatest ``order`` value; ties all kept.

    Written as a grouped maximum joined back to the rows rather than a rank
    window: the maximum is a partial (map-side) aggregate, so a key holding a
    large share of the rows never lands whole in one sort, and the join back
    is split by adaptive skew handling.
    """
    latest = df.groupBy(*keys).agg(F.max(order).alias("__latest"))
    joined = df.join(latest, list(keys), "inner")
    return joined.filter(F.col(order) == F.col("__latest")).drop("__latest")


def on_or_after_join(
    anchors: DataFrame,
    events: DataFrame,
    anchor_key: str,
    event_key: str,
    anchor_date: str,
    event_date: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join plus ``event_date >= anchor_date``: every later event, not an as-of join."""
    cond = (anchors[anchor_key] == events[event_key]) & (events[event_date] >= anchors[anchor_date])
    return anchors.join(events, cond, how)


def filter_group_size(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keep every row of groups holding at least ``min_rows`` rows.

    The group sizes are a partial aggregate; the rows are then kept by a semi
    join, so no group is ever gathered into one window partition.
    """
    big = df.groupBy(*keys).count().filter(F.col("count") >= min_rows).select(*keys)
    return df.join(big, list(keys), "left_semi")


def join_group_total(
    df: DataFrame, totals_of: DataFrame, keys: Sequence[str], name: str = "total", weight: str | None = None
) -> DataFrame:
    """Attach each key group's total in ``totals_of`` as a denominator column.

    The total is the group's row count, or the sum of ``weight`` when
    ``totals_of`` is already aggregated (rows carrying counts).
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    totals = totals_of.groupBy(*keys).agg(measure.alias(name))
    return df.join(totals, list(keys), "left")


def scalar_value(df: DataFrame, column: str) -> Column:
    """An uncorrelated one-value subquery usable inside expressions (stays in the plan)."""
    return df.select(column).scalar()


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value of ``col``, largest first (ties by value).

    A grouped count, combined map-side; only one row per value and partition
    is shuffled.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )
