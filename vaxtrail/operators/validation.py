"""Constraint checks: required values, keys, references and row rules.

Each check is one distributed pass that returns only violations or counts;
nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, missing: Mapping[str, Column]) -> DataFrame:
    """Count missing values per column in a single pass.

    ``missing`` maps each column name to a predicate that is true when the
    value counts as missing (usually ``isNull``).  Output: column_name,
    null_rows; zero counts included.
    """
    names = list(missing)
    counts = df.agg(*[F.count_if(missing[n]).alias(n) for n in names])
    return counts.unpivot([], names, "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("long").alias("null_rows")
    )


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> Column:
    """True for rows missing any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, or with a missing part.

    Output: the key columns, rows (holding that value, repeats counted) and
    distinct_rows (distinct whole rows among them).  Whole rows are counted
    first (combined map-side), then the much smaller distinct rows are
    grouped by key, instead of a distinct count per key.
    """
    if set(keys) == set(df.columns):
        # The key is the whole row: one grouping tells all.
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("distinct_rows", F.lit(1).cast("long"))
        return grouped.filter((F.col("rows") >= 2) | rows_with_nulls(grouped, keys))
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    grouped = whole.groupBy(*keys).agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    partial = rows_with_nulls(grouped, keys)
    return grouped.filter((F.col("rows") >= 2) | partial)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent value."""
    parents = parent.select(F.col(parent_column).alias("__parent")).filter(F.col("__parent").isNotNull())
    present = child.filter(F.col(column).isNotNull())
    return present.join(parents, present[column] == parents["__parent"], "left_anti")


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: orphan_rows (repeats counted) and orphan_values (distinct).

    Rows are counted per value before they meet the parents, so a value that
    very many rows hold is one row in the join.
    """
    values = child.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return check_foreign_key(values, column, parent, parent_column).agg(
        F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def rule_fails(rule: Column) -> Column:
    """True when a row rule is false; a null outcome passes, as in a database check."""
    return F.coalesce(~rule, F.lit(False))


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows failing each rule in one pass.  Output: rule, violating_rows."""
    names = list(rules)
    counts = df.agg(*[F.count_if(rule_fails(rules[n])).alias(n) for n in names])
    return counts.unpivot([], names, "rule", "violating_rows").select(
        "rule", F.col("violating_rows").cast("long").alias("violating_rows")
    )
