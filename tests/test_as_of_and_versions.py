"""Hand-made rows for dates, late doses, table versions and interrupted writes."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F
from vaxtrail.functions.dates import SERIAL_SHAPE, YMD_SHAPE
from vaxtrail.operators import graph
from vaxtrail.operators.graph import edge_components
from vaxtrail.plans import logistics
from vaxtrail.sources.sinks import read_current, write_version
from vaxtrail.sources.tables import Tables
from vaxtrail.streaming import doses
from vaxtrail.streaming.engine import committed_rows, write_batch


def test_date_shapes_do_not_take_a_line_break(spark):
    rows = spark.createDataFrame([("44237\n",), ("2021-02-10\n",), ("44237",), ("2021-2-1",)], "t string")
    got = [tuple(r) for r in rows.select(F.col("t").rlike(SERIAL_SHAPE), F.col("t").rlike(YMD_SHAPE)).collect()]
    assert got == [(False, False), (False, False), (True, False), (False, True)]


def test_shift_matrix_keeps_stations_without_known_weekdays(spark):
    shifts = spark.createDataFrame([("A", "Monday", "w1"), ("B", "Holiday", "w1")], "station string, weekday string, worker string")
    got = {r["station"]: r["Monday"] for r in logistics.staff_shift_matrix(spark, Tables.from_frames(spark, {"shifts": shifts})).collect()}
    assert got == {"A": 1, "B": 0}


def test_a_new_version_brings_its_own_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.range(1), path)
    write_version(spark.range(1).withColumn("more", F.lit(1)), path)
    assert read_current(spark, path).columns == ["id", "more"]


def test_late_doses_are_written_once(spark, tmp_path):
    source = tmp_path / "vaccinepatients.parquet"
    schema = "vaccinationdate date, location string, patientssno string"
    late = [(date(2021, 1, 4), "A", "p1"), (date(2021, 1, 4), "A", "p1"), (date(2021, 2, 1), "A", None)]
    for rows in ([(date(2022, 6, 1), "A", "p1")], late, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
    got = doses.stream_dose_dedup(spark, str(tmp_path))
    assert sorted(map(str, got.collect())) == sorted({str(r) for r in spark.read.parquet(str(source)).select(*got.columns).collect()})


def test_half_written_batches_are_written_again(spark, tmp_path):
    path = str(tmp_path / "rows")
    half = os.path.join(path, "batch_id=0", "attempt=lost")
    spark.range(5).write.parquet(half)
    os.rename(os.path.join(half, "_SUCCESS"), str(tmp_path / "moved"))
    write_batch(spark.range(3), path, 0)
    write_batch(spark.range(9), path, 0)
    assert committed_rows(spark, path).count() == 3


def test_long_chains_settle(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert [tuple(r) for r in edge_components(edges).groupBy("component").count().collect()] == [(0, 300)]


def test_components_of_few_links_take_few_jobs(spark):
    """Links that fit in a task are joined there, however long their chains are."""
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    spark.sparkContext.setJobGroup("few-links", "components of a chain")
    edge_components(edges)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) <= 6
    spark.sparkContext.setJobGroup("others", "")


def test_components_of_many_links(spark, monkeypatch):
    """Links of more than one task give the same components, also for text."""
    monkeypatch.setattr(graph, "TASK_LINKS", 40)
    edges = spark.range(1, 400, 1, 5).where("id % 100 <> 0").select(
        F.format_string("n%03d", F.col("id")).alias("a"), F.format_string("n%03d", F.col("id") - 1).alias("b")
    )
    found = edge_components(edges.union(edges.select("b", "a")))
    assert sorted(map(tuple, found.collect())) == [(f"n{i:03d}", f"n{i // 100}00") for i in range(400)]
