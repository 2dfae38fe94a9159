"""Cross-tabs and long-to-wide pivots with explicit category values.

Pivot values are always passed explicitly: Spark then skips the extra job
that would otherwise collect the distinct values to the driver, and an
empty category still becomes a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rename_pivot(df: DataFrame, values: Sequence, names: Sequence[str] | None) -> DataFrame:
    if names is None:
        return df
    return df.withColumnsRenamed({str(v): n for v, n in zip(values, names)})


def crosstab_count(
    df: DataFrame,
    rows: Sequence[str],
    col: str,
    values: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Count matrix: one row per ``rows`` group, one column per value of ``col``; empty cells are 0."""
    counted = df.groupBy(*rows).pivot(col, list(values)).count()
    counted = counted.fillna(0, subset=[str(v) for v in values])
    return _rename_pivot(counted, values, names)


def _cell_counts(df: DataFrame, rows: Sequence[str], col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isin(list(values))).groupBy(*rows, col).agg(F.count(F.lit(1)).alias("__n"))


def crosstab_column_percent(
    df: DataFrame,
    rows: Sequence[str],
    col: str,
    values: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Each cell as a percentage of its column's total (a double); empty columns give 0.

    The column totals come from a window over the already aggregated cells,
    whose number is bounded by (row groups x categories), not by the input.
    """
    from pyspark.sql import Window

    cells = _cell_counts(df, rows, col, values)
    total = F.sum("__n").over(Window.partitionBy(col))
    cells = cells.withColumn("__pct", F.col("__n").cast("double") * 100.0 / total)
    wide = cells.groupBy(*rows).pivot(col, list(values)).agg(F.first("__pct"))
    wide = wide.fillna(0.0, subset=[str(v) for v in values])
    return _rename_pivot(wide, values, names)


def crosstab_total_percent(
    df: DataFrame,
    rows: Sequence[str],
    col: str,
    values: Sequence,
    denominator: Column,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Each cell as a percentage of ``denominator`` (e.g. a scalar subquery of all rows)."""
    cells = _cell_counts(df, rows, col, values)
    cells = cells.withColumn("__pct", F.col("__n").cast("double") * 100.0 / denominator.cast("double"))
    wide = cells.groupBy(*rows).pivot(col, list(values)).agg(F.first("__pct"))
    wide = wide.fillna(0.0, subset=[str(v) for v in values])
    return _rename_pivot(wide, values, names)


def pivot_values(
    df: DataFrame,
    key: str,
    col: str,
    values: Sequence,
    measure: Column,
    fill=None,
) -> DataFrame:
    """Long to wide: one column per category value holding ``measure`` (one value per cell)."""
    wide = df.groupBy(key).pivot(col, list(values)).agg(F.first(measure))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(v) for v in values])
    return wide
