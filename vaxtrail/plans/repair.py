"""Repair references that miss their parent only by letter case or white space around them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.operators.validation import check_foreign_key
from vaxtrail.schema import REFERENCES, TABLE_ORDER
from vaxtrail.session import checkpoint_root, scratch_path
from vaxtrail.sources.sinks import write_version
from vaxtrail.sources.tables import tables_of


def plain(value: Column) -> Column:
    """A value in lower case without white space at its ends, by Unicode's rules for both."""
    return F.regexp_replace(F.lower(value), r"(?U)^\s+|\s+$", "")


def matched_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Orphaned values with their rows, the number of parent values they fit (``fits``) and one of these.

    Only distinct values meet: a value that very many rows hold is one row here.
    """
    values = child.groupBy(column).agg(F.count("*").alias("rows"))
    orphans = check_foreign_key(values, column, parent, parent_column).select(F.col(column).alias("value"), "rows")
    parents = parent.select(F.col(parent_column).alias("parent")).where("parent is not null").distinct()
    fitting = parents.groupBy(plain(F.col("parent")).alias("key")).agg(F.count("*").alias("fits"), F.min("parent").alias("repaired"))
    return orphans.join(fitting, plain(F.col("value")) == F.col("key"), "left").select("value", "rows", F.coalesce("fits", F.lit(0)).alias("fits"), "repaired")


def repair_references(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Replace orphaned references that fit exactly one parent value, and store all twelve tables.

    A value that fits two or more parents stays as it is, as do all other
    columns and rows; repairing the repaired tables changes nothing.  The
    tables are stored as new versions below ``target`` (default
    ``repaired_tables`` below the shared checkpoint folder).  Output per
    reference: child, parent, orphan_rows, repaired_rows, repaired_values,
    ambiguous_rows.
    """
    checkpoint_root(spark)
    t = tables_of(spark, source)
    root = target or scratch_path(spark, "repaired_tables")
    repaired, counts = {name: t[name] for name in TABLE_ORDER}, []
    for ref in REFERENCES:
        found = matched_orphans(t[ref.child_table], ref.child_column, t[ref.parent_table], ref.parent_column).checkpoint()
        one, rows = F.col("fits") == 1, F.col("rows")
        counts.append(found.agg(
            F.lit(ref.child).alias("child"), F.lit(ref.parent).alias("parent"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(one, rows)), F.lit(0)).cast("long").alias("repaired_rows"),
            F.count_if(one).alias("repaired_values"),
            F.coalesce(F.sum(F.when(F.col("fits") > 1, rows)), F.lit(0)).cast("long").alias("ambiguous_rows"),
        ))
        table = repaired[ref.child_table]
        better = table.join(found.where(one).select("value", "repaired"), F.col(ref.child_column) == F.col("value"), "left")
        repaired[ref.child_table] = better.withColumn(ref.child_column, F.coalesce("repaired", ref.child_column)).select(table.columns)
    for name, table in repaired.items():
        write_version(table, f"{root}/{name}")
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _repair_sql(ref) -> str:
    child, parent = f"{ref.child_table} WHERE {ref.child_column}", f"{ref.parent_table} WHERE {ref.parent_column}"
    fits = (
        f"(SELECT count(DISTINCT {ref.parent_column}) FROM {ref.parent_table} "
        f"WHERE trim(lower({ref.parent_column})) = trim(lower(c.{ref.child_column})))"
    )
    return f"""
SELECT '{ref.child}' AS child, '{ref.parent}' AS parent, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       CAST(coalesce(sum(n) FILTER (fits = 1), 0) AS BIGINT) AS repaired_rows, count(*) FILTER (fits = 1) AS repaired_values,
       CAST(coalesce(sum(n) FILTER (fits > 1), 0) AS BIGINT) AS ambiguous_rows
FROM (
  SELECT n, {fits} AS fits FROM (
    SELECT {ref.child_column}, count(*) AS n FROM {child} NOT IN (SELECT {ref.parent_column} FROM {parent} IS NOT NULL) GROUP BY ALL
  ) c
)"""


REPAIR_REFERENCES_SQL = "\nUNION ALL\n".join(_repair_sql(ref) for ref in REFERENCES)
