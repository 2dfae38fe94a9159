"""SQL over the programme tables: register them as views and run parameterised SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxtrail.schema import TABLE_ORDER
from vaxtrail.sources.tables import tables_of


def register_tables(spark: SparkSession, source, names: list[str] | None = None) -> None:
    """Register the programme tables of ``source`` as temporary views under their names."""
    t = tables_of(spark, source)
    for name in names or TABLE_ORDER:
        t[name].createOrReplaceTempView(name)


def sql_source(spark: SparkSession, text: str, args: dict | None = None, source=None) -> DataFrame:
    """Run SQL with named parameters (``:name``) and return a lazy DataFrame.

    When ``source`` is given, its tables are registered first.  Parameters are
    bound as literals, so dates and names never need quoting in the text.
    """
    if source is not None:
        register_tables(spark, source)
    return spark.sql(text, args=args or {})
