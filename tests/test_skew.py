"""Hot keys: one person, one session and one batch holding a large share of the rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vaxtrail.plans import coverage, facts, loading, logistics, safety
from vaxtrail.schema import TABLES

# Made-up programme rows for the test; "HOT" is one person with a third of all doses.
SITES = ["Mass Centre 1", "Clinic 2", "clinic 2 "]
PRODUCTS = [("V01", "A", 2, -80, -60), ("V02", "B", 1, 2, 8)]


def _tables(seed: int = 7) -> dict[str, list[tuple]]:
    rnd = random.Random(seed)
    start = dt.date(2021, 1, 4)
    days = [start + dt.timedelta(days=i) for i in range(120)]
    batches = [(f"B{i:03d}", 50 + i, PRODUCTS[i % 2][0], "M1", start, start + dt.timedelta(days=400), SITES[i % 2]) for i in range(20)]
    sessions = [(d, s, batches[(i * 3 + j) % 20][0]) for i, d in enumerate(days) for j, s in enumerate(SITES[:2])]
    people = [(f"P{i:04d}", f"name {i}", dt.date(1950 + i % 60, 1 + i % 12, 1 + i % 28), "F" if i % 2 else "M") for i in range(400)]
    people.append(("HOT", "hot person", dt.date(1980, 2, 29), "F"))
    doses = []
    for d in days:  # the hot person: a dose at both sites every day
        doses += [(d, SITES[0], "HOT"), (d, SITES[1], "HOT")]
    hot_day = days[10]
    doses += [(hot_day, SITES[0], p[0]) for p in people[:200]]  # one hot session
    for _ in range(300):
        doses.append((rnd.choice(days), rnd.choice(SITES), rnd.choice(people)[0]))
    doses += doses[:40]  # exact repeats
    reports = [("HOT", rnd.choice(["fever", "rash"]), (rnd.choice(days) + dt.timedelta(days=3)).isoformat()) for _ in range(200)]
    reports += [(rnd.choice(people)[0], "fever", rnd.choice(days).isoformat()) for _ in range(200)]
    reports += [("HOT", "fever", "2021-02-30"), ("HOT", "rash", "44237"), ("HOT", "rash", None)]
    legs = [("B000", SITES[i % 2], SITES[(i + 1) % 2], days[i], days[i]) for i in range(60)]
    legs += [("B001", SITES[0], SITES[1], days[5], days[4]), ("B001", SITES[1], SITES[0], days[5], days[4])]
    return {
        "vaccinetype": PRODUCTS,
        "vaccinebatch": batches,
        "vaccinations": sessions,
        "patients": people,
        "vaccinepatients": doses,
        "diagnosis": reports,
        "transportationlog": legs,
        "vaccinationstations": [(s, f"Road {i}", f"+358 {i}") for i, s in enumerate(SITES[:2])],
        "symptoms": [("fever", 0), ("rash", 1)],
    }


# Tables beside the raw programme tables, which the reference SQL expects in every folder.
OTHERS = {
    "productlimits": "vaccineid string, mininterval int, secondinterval int, transitdays int",
    "reportreceipts": "receiptid string, patient string, symptom string, reportdate string, receiveddate date",
}


@pytest.fixture(scope="module")
def hot_folder(spark):
    folder = tempfile.mkdtemp(prefix="vaxtrail-skew-")
    rows = _tables()
    for name, spec in TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), spec.raw_ddl)
        df.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name, schema in OTHERS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = [
    (facts.dose_facts, facts.DOSE_FACTS_SQL),
    (safety.symptom_frequency, safety.SYMPTOM_FREQUENCY_SQL),
    (safety.symptom_frequency_site_mode, safety.SYMPTOM_FREQUENCY_SITE_MODE_SQL),
    (safety.symptom_onset_days, safety.SYMPTOM_ONSET_DAYS_SQL),
    (safety.single_dose_symptom_counts, safety.SINGLE_DOSE_SYMPTOM_COUNTS_SQL),
    (coverage.two_dose_patients, coverage.TWO_DOSE_PATIENTS_SQL),
    (coverage.course_completion, coverage.COURSE_COMPLETION_SQL),
    (coverage.cumulative_vaccinations, coverage.CUMULATIVE_VACCINATIONS_SQL),
    (logistics.batch_locations, logistics.BATCH_LOCATIONS_SQL),
    (logistics.station_daily_running_totals, logistics.STATION_DAILY_RUNNING_TOTALS_SQL),
    (logistics.session_batch_usage, logistics.SESSION_BATCH_USAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_match_reference_sql(spark, hot_folder, query, sql):
    assert_same(query(spark, hot_folder), hot_folder, sql)


def test_one_date_is_spread_over_several_tasks(spark):
    doses = spark.range(20000).select(
        F.lit(dt.date(2021, 5, 1)).alias("vaccinationdate"), F.lit("Clinic 2").alias("location"), F.col("id").cast("string").alias("patientssno")
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert loading._clustered("vaccinepatients", doses).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)
