"""Streaming jobs over symptom reports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date, week_start
from vaxtrail.plans.facts import REPAIRED_REPORTS_CTE
from vaxtrail.sources.tables import table_scan
from vaxtrail.streaming.engine import (
    append_new_distinct,
    committed_rows,
    read_result,
    read_table_stream,
    rows_in,
    run_until_caught_up,
    stream_paths,
    write_batch,
)


def stream_weekly_symptom_reports(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Weekly report counts per symptom, kept current as reports stream in.

    Distinct reports with a repairable date are kept once each (compared with
    those already written); the counts of the weeks a micro-batch touched
    are recomputed.  Late reports of any age are included.
    Returns: week_start, symptom, reports, patients.
    """
    paths = stream_paths(spark, "weekly_symptom_reports", source)
    keys = ["patient", "symptom", "reportdate_raw"]

    def process(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(
            "patient", "symptom", F.col("reportdate").alias("reportdate_raw"), repair_date("reportdate").alias("day")
        ).filter(F.col("day").isNotNull())
        dated = dated.withColumn("week_start", week_start("day")).drop("day")
        touched = append_new_distinct(dated, batch_id, paths["rows"], keys, "week_start")
        rows = rows_in(spark, paths["rows"], touched, "week_start")
        counts = rows.groupBy("week_start", "symptom").agg(
            F.count(F.lit(1)).alias("reports"), F.count_distinct("patient").alias("patients")
        )
        write_batch(counts, paths["result"], batch_id)

    run_until_caught_up(read_table_stream(spark, source, "diagnosis", files_per_trigger), paths["checkpoint"], process)
    result = read_result(
        spark, paths["result"], "symptom string, reports bigint, patients bigint, week_start date", "week_start"
    )
    return result.select(
        F.col("week_start").cast("date"), "symptom", F.col("reports").cast("long"), F.col("patients").cast("long")
    )


def stream_critical_alerts(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raise one alert per distinct critical symptom report as reports stream in.

    Symptoms and patients are static tables.  Each micro-batch keeps the
    reports of critical symptoms, drops those already alerted by earlier
    batches (the alert table is the de-duplication state, so no lateness
    bound applies and a report with an unrepairable date still alerts once),
    and appends the rest to the append-only alert table.
    Returns: patient, symptom, reportdate, known_patient.
    """
    paths = stream_paths(spark, "critical_alerts", source)
    critical = table_scan(spark, source, "symptoms").filter(F.col("criticality") == 1).select(
        F.col("name").alias("symptom")
    )
    people = table_scan(spark, source, "patients").select(F.col("ssno").alias("patient"), F.lit(True).alias("__known"))
    keys = ["patient", "symptom", "reportdate"]
    alerts_path = paths["result"]

    def process(batch: DataFrame, batch_id: int) -> None:
        reports = batch.select("patient", "symptom", repair_date("reportdate").alias("reportdate"))
        fresh = reports.join(critical, "symptom", "left_semi").dropDuplicates(keys)
        written = committed_rows(spark, alerts_path)
        if written is not None:
            earlier = written.filter(F.col("batch_id") < batch_id).select(*keys)
            fresh = fresh.join(earlier, [fresh[k].eqNullSafe(earlier[k]) for k in keys], "left_anti")
        alerts = fresh.join(people, "patient", "left").select(
            "patient", "symptom", "reportdate", F.coalesce(F.col("__known"), F.lit(False)).alias("known_patient")
        )
        write_batch(alerts, alerts_path, batch_id)

    run_until_caught_up(read_table_stream(spark, source, "diagnosis", files_per_trigger), paths["checkpoint"], process)
    result = read_result(spark, alerts_path, "patient string, symptom string, reportdate date, known_patient boolean")
    return result.select("patient", "symptom", F.col("reportdate").cast("date"), "known_patient")


# ---------------------------------------------------------------- reference SQL (DuckDB), over the table at rest

STREAM_WEEKLY_SYMPTOM_REPORTS_SQL = f"""
WITH {REPAIRED_REPORTS_CTE.replace("FROM diagnosis", "FROM (SELECT DISTINCT * FROM diagnosis)")}
SELECT CAST(date_trunc('week', reportdate) AS DATE) AS week_start, symptom,
       CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT patient) AS BIGINT) AS patients
FROM repaired WHERE reportdate IS NOT NULL GROUP BY ALL
"""

STREAM_CRITICAL_ALERTS_SQL = f"""
WITH {REPAIRED_REPORTS_CTE}
SELECT DISTINCT r.patient, r.symptom, r.reportdate,
       EXISTS (SELECT 1 FROM patients p WHERE p.ssno = r.patient) AS known_patient
FROM repaired r WHERE r.symptom IN (SELECT name FROM symptoms WHERE criticality = 1)
"""
