"""Approximate aggregates for dashboards over very large dose and report tables.

Sketches keep a bounded state per group and merge across partitions, so
these queries never shuffle the raw (group, value) pairs that exact
distinct counts and exact quantiles need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import age_in_years
from vaxtrail.operators.stats import approx_quantiles
from vaxtrail.operators.topk import top_k
from vaxtrail.plans.facts import batched_doses
from vaxtrail.sources.tables import tables_of

QUARTILES = [0.25, 0.5, 0.75]


def approx_distinct_patients_by_station(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct people dosed at each site (HyperLogLog++).

    ``rsd`` is the sketch's relative standard deviation; at 0.01 the estimate
    stays well within 5% of the exact count.  Sites are exact.
    """
    doses = tables_of(spark, source).vaccinepatients
    return doses.groupBy("location").agg(
        F.approx_count_distinct("patientssno", rsd).cast("double").alias("patients_estimate")
    )


def approx_age_quantiles(spark: SparkSession, source, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of age at dose, per product (Greenwald-Khanna sketches).

    Ages are completed years on the dose date of distinct doses with a
    session, a known batch and a known patient with a birth date.  The rank
    error is at most n / ``accuracy``.
    """
    t = tables_of(spark, source)
    doses = batched_doses(t)
    people = t.patients.select(F.col("ssno").alias("patientssno"), "dateofbirth").filter(F.col("dateofbirth").isNotNull())
    aged = doses.join(people, "patientssno").select(
        "vaccineid", age_in_years(F.col("dateofbirth"), F.col("vaccinationdate")).alias("age")
    )
    q = approx_quantiles(aged, ["vaccineid"], "age", QUARTILES, accuracy)
    return q.select("vaccineid", F.col("quantile").cast("double"), F.col("value").cast("int").alias("age"))


def approx_top_symptoms(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k most reported symptoms with their report counts.

    Symptom names are few, so the counts are computed exactly: the grouped
    count is combined on the map side and the shuffle carries one row per
    symptom and partition.  Exact counts meet every accuracy bound of an
    approximate top-k list.  Ties are broken by name.
    """
    d = tables_of(spark, source).diagnosis
    counts = d.groupBy("symptom").agg(F.count(F.lit(1)).alias("reports"))
    top = top_k(counts, [F.desc("reports"), F.asc("symptom")], k)
    return top.select("symptom", F.col("reports").cast("double").alias("reports_estimate"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The top-k list is computed exactly, so exact SQL states its result.
APPROX_TOP_SYMPTOMS_SQL = """
SELECT symptom, CAST(count(*) AS DOUBLE) AS reports_estimate
FROM diagnosis GROUP BY symptom ORDER BY count(*) DESC, symptom LIMIT 10
"""
