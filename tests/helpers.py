"""Build small programme tables in memory for hand-computed test cases."""

from __future__ import annotations

import datetime as dt

from vaxtrail.schema import TABLES
from vaxtrail.sources.tables import Tables


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_tables(spark, **rows) -> Tables:
    """Every table with the given rows (tuples in declared column order); others empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), spec.raw_ddl) for name, spec in TABLES.items()}
    return Tables.from_frames(spark, frames)
