"""Relations that must hold between results, whatever the data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vaxtrail.functions.labels import AGE_COLUMNS
from vaxtrail.operators.stats import two_proportion_test
from vaxtrail.plans import coverage, logistics, safety
from vaxtrail.schema import TABLES
from vaxtrail.sources.tables import Tables


def test_stock_per_product_sums_to_site_total(spark, sf001):
    total = {r["name"]: r["totalnoofvaccines"] for r in logistics.stock_by_station(spark, sf001).collect()}
    per = logistics.stock_by_station_type(spark, sf001).groupBy("name").agg(F.sum("noofvaccines").alias("s"))
    assert {r["name"]: r["s"] for r in per.collect()} == total


def test_coverage_columns_sum_to_100(spark, sf001):
    rows = coverage.coverage_by_age(spark, sf001).collect()
    for c in AGE_COLUMNS:
        s = sum(r[c] for r in rows)
        assert s == 0 or math.isclose(s, 100.0, abs_tol=1e-9)


def test_dose_history_has_one_row_per_patient(spark, sf001):
    hist = coverage.patient_dose_history(spark, sf001, overflow="ignore")
    patients = Tables(spark, sf001).patients
    assert hist.count() == patients.count() == hist.select("ssno").distinct().count()


def test_swapping_groups_negates_z(spark):
    rows = [("a", 1)] * 30 + [("a", 0)] * 70 + [("b", 1)] * 45 + [("b", 0)] * 55
    df = spark.createDataFrame(rows, "g string, y int")
    ab = two_proportion_test(df, "g", "y", "a", "b").first()
    ba = two_proportion_test(df, "g", "y", "b", "a").first()
    assert math.isclose(ab["z"], -ba["z"]) and math.isclose(ab["p_value"], ba["p_value"])


def test_repartitioned_input_gives_the_same_result(spark, sf001):
    plain = Tables(spark, sf001)
    shuffled = Tables.from_frames(spark, {name: plain[name].repartition(7) for name in TABLES})
    for query in (safety.symptom_frequency, coverage.cumulative_vaccinations, logistics.batch_locations):
        a = sorted(tuple(r) for r in query(spark, plain).collect())
        b = sorted(tuple(r) for r in query(spark, shuffled).collect())
        assert a == b, query.__name__


def test_stored_dose_facts_give_the_same_results(spark, sf001):
    import tempfile

    from vaxtrail.plans import facts

    target = tempfile.mkdtemp(prefix="vaxtrail-facts-") + "/dose_facts"
    stored = facts.store_dose_facts(spark, sf001, target)
    for query in (safety.symptom_frequency, coverage.course_completion, logistics.product_mix_by_station,
                  safety.single_dose_symptom_counts):
        a = sorted((tuple(r) for r in query(spark, sf001).collect()), key=repr)
        b = sorted((tuple(r) for r in query(spark, stored).collect()), key=repr)
        assert a == b, query.__name__
