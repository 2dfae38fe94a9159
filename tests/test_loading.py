"""The loader publishes only clean tables and reports consistent counts."""

# Every person, site, batch and report below is made up for these tests.

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import d, make_tables
from vaxtrail.plans import loading
from vaxtrail.schema import REFERENCES, TABLE_ORDER, TABLES


def test_load_publishes_clean_tables(spark, sf0001):
    target = tempfile.mkdtemp(prefix="vaxtrail-load-test-")
    summary = {r["table_name"]: (r["loaded"], r["rejected"]) for r in loading.load_vaccine_tables(spark, sf0001, target).collect()}
    assert list(summary) == TABLE_ORDER or set(summary) == set(TABLE_ORDER)
    run = loading.published_run(spark, target)
    clean = {t: spark.read.parquet(os.path.join(run, t)) for t in TABLE_ORDER}
    raw_diag = spark.read.parquet(os.path.join(sf0001, "diagnosis.parquet")).count()
    assert summary["diagnosis"] == (raw_diag, 0)
    for table in TABLE_ORDER:
        df = clean[table]
        assert df.count() == summary[table][0]
        if table in loading.EXEMPT_TABLES:
            continue
        spec = TABLES[table]
        assert df.filter(" OR ".join(f"{c} IS NULL" for c in spec.column_names())).count() == 0
        assert df.groupBy(*spec.key).count().filter("count > 1").count() == 0
        distinct_raw = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).distinct().count()
        assert summary[table][0] + summary[table][1] <= distinct_raw
    for ref in REFERENCES:
        if ref.child_table in loading.EXEMPT_TABLES:
            continue
        child, parent = clean[ref.child_table], clean[ref.parent_table]
        orphans = child.join(parent.select(F.col(ref.parent_column).alias("__p")), F.col(ref.child_column) == F.col("__p"), "left_anti")
        assert orphans.count() == 0, ref.child
    # A rerun publishes a new run with the same counts.
    again = {r["table_name"]: (r["loaded"], r["rejected"]) for r in loading.load_vaccine_tables(spark, sf0001, target).collect()}
    assert again == summary
    assert loading.published_run(spark, target) != run


def test_load_rejects_planted_violations(spark):
    site = "S"
    t = make_tables(
        spark,
        vaccinetype=[("V01", "A", 2, -80, -60), ("V01", "A2", 2, -80, -60), ("V02", "B", 2, -25, -15)],
        manufacturer=[("M1", "FI", "1", "V02"), ("M2", "FI", "2", "V01")],
        vaccinationstations=[(site, "Road", "1")],
        vaccinebatch=[
            ("B1", 10, "V02", "M1", d("2021-01-01"), d("2022-01-01"), site),
            ("B2", 10, "V02", "M1", d("2021-01-01"), d("2021-03-01"), site),  # shelf life too short
            ("B3", 10, "V02", "M9", d("2021-01-01"), d("2022-01-01"), site),  # unknown maker
        ],
        patients=[("P1", "p", d("1990-01-01"), "F"), ("P2", "q", d("1990-01-01"), "f"), ("P1", "p", d("1990-01-01"), "F")],
        diagnosis=[("P1", "x", "2021-13-01"), ("P1", "x", "2021-13-01"), ("P9", None, None)],
    )
    target = tempfile.mkdtemp(prefix="vaxtrail-load-test-")
    summary = {r["table_name"]: (r["loaded"], r["rejected"]) for r in loading.load_vaccine_tables(spark, t, target).collect()}
    assert summary["vaccinetype"] == (1, 2)  # V01 held by two rows
    assert summary["manufacturer"] == (1, 1)  # M2 names a rejected product
    assert summary["vaccinebatch"] == (1, 2)
    assert summary["patients"] == (1, 1)  # the exact repeat counts once; 'f' fails the gender rule
    assert summary["diagnosis"] == (3, 0)
    run = loading.published_run(spark, target)
    reasons = {r["reasons"] for r in spark.read.parquet(os.path.join(run, "_quarantine")).collect()}
    assert "rule shelf_life" in reasons and "duplicate key" in reasons


def test_doses_are_dealt_once_to_find_repeats_and_unknown_people(spark):
    """With more people than can be sent to every task, the doses are still shuffled once."""
    people = spark.range(100_000).select(F.col("id").cast("string").alias("ssno"))
    sites = spark.range(5).select(F.col("id").cast("string").alias("name"))
    doses = people.selectExpr("DATE '2021-02-01' AS vaccinationdate", "'1' AS location", "ssno AS patientssno")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        checked = loading.check_table("vaccinepatients", loading.own_reasons("vaccinepatients", doses), {"patients": people, "vaccinationstations": sites})
        plan = checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the doses, one for the people and one for the sites.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_doses_without_a_person_are_rejected_once(spark):
    """The rows are made up: repeated doses with and without a person, and one of an unknown person."""
    t = make_tables(
        spark,
        vaccinationstations=[("S", "Road", "1")],
        patients=[("P1", "p", d("1990-01-01"), "F")],
        vaccinepatients=[(d("2021-02-01"), "S", p) for p in ("P1", "P1", None, None, "P9")] + [(d("2021-02-02"), "S", None)],
    )
    rows = loading.own_reasons("vaccinepatients", t.vaccinepatients)
    found = loading.check_table("vaccinepatients", rows, {n: t[n] for n in ("patients", "vaccinationstations")})
    assert sorted((r["patientssno"] or "", *r["__reasons"]) for r in found.collect()) == [
        ("", "missing value"), ("", "missing value"), ("P1",), ("P9", "orphan vaccinepatients.patientssno -> patients.ssno"),
    ]
