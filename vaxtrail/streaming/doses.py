"""Streaming jobs over dose records as they arrive."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.plans.facts import DOSE_KEY
from vaxtrail.sources.tables import table_scan
from vaxtrail.streaming.engine import (
    append_new_distinct,
    read_result,
    read_table_stream,
    rows_in,
    run_until_caught_up,
    stream_paths,
    write_batch,
)


def stream_dose_dedup(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Write each distinct dose record exactly once to a clean dose table as records stream in.

    A micro-batch's rows are compared with what is already written for the
    same dates, so a record counts as new or repeated however late it comes.
    Returns the clean table's content.
    """
    paths = stream_paths(spark, "dose_dedup", source)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_distinct(batch.select(*DOSE_KEY), batch_id, paths["rows"], DOSE_KEY, "vaccinationdate")

    run_until_caught_up(read_table_stream(spark, source, "vaccinepatients", files_per_trigger), paths["checkpoint"], process)
    return read_result(spark, paths["rows"], "vaccinationdate date, location string, patientssno string").select(*DOSE_KEY)


def stream_daily_dose_counts(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-day dose and distinct-person counts current as dose records stream in.

    Each micro-batch appends its new distinct records (compared with those
    already written, so repeats are caught however late they come) and then
    recomputes the counts of only the days it touched; a day's current
    counts are those of the newest batch that touched it.  Late records of any
    age are included.  Returns: vaccinationdate, doses, patients.
    """
    paths = stream_paths(spark, "daily_dose_counts", source)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = append_new_distinct(batch.select(*DOSE_KEY), batch_id, paths["rows"], DOSE_KEY, "vaccinationdate")
        rows = rows_in(spark, paths["rows"], touched, "vaccinationdate")
        counts = rows.groupBy("vaccinationdate").agg(
            F.count(F.lit(1)).alias("doses"), F.count_distinct("patientssno").alias("patients")
        )
        write_batch(counts, paths["result"], batch_id)

    run_until_caught_up(read_table_stream(spark, source, "vaccinepatients", files_per_trigger), paths["checkpoint"], process)
    result = read_result(spark, paths["result"], "doses bigint, patients bigint, vaccinationdate date", "vaccinationdate")
    return result.select(
        F.col("vaccinationdate").cast("date"), F.col("doses").cast("long"), F.col("patients").cast("long")
    )


def stream_session_overuse(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Flag sessions whose distinct attendees exceed their batch's size, as dose records stream in.

    Sessions and batches are static tables; attendee sets are maintained per
    day and the flags of the touched days are recomputed each micro-batch.
    Returns: vaccinationdate, location, batchid, attendees, numvaccines.
    """
    paths = stream_paths(spark, "session_overuse", source)
    keys = ["vaccinationdate", "location", "patientssno"]
    sessions = table_scan(spark, source, "vaccinations").select("vaccinationdate", "location", "batchid")
    sizes = table_scan(spark, source, "vaccinebatch").select("batchid", "numvaccines")
    session_sizes = sessions.join(sizes, "batchid")

    def process(batch: DataFrame, batch_id: int) -> None:
        attendees = batch.select(*keys).filter(F.col("patientssno").isNotNull())
        touched = append_new_distinct(attendees, batch_id, paths["rows"], keys, "vaccinationdate")
        rows = rows_in(spark, paths["rows"], touched, "vaccinationdate")
        # The rows are distinct, so a session's rows are its people.
        counts = rows.groupBy("vaccinationdate", "location").agg(F.count("patientssno").alias("attendees"))
        flagged = (
            counts.join(session_sizes, ["vaccinationdate", "location"])
            .filter(F.col("attendees") > F.col("numvaccines"))
            .select("location", "batchid", "attendees", "numvaccines", "vaccinationdate")
        )
        # Attendee sets only grow, so a flagged session stays flagged: the
        # newest batch that wrote a day holds all of that day's flags.
        write_batch(flagged, paths["result"], batch_id)

    run_until_caught_up(read_table_stream(spark, source, "vaccinepatients", files_per_trigger), paths["checkpoint"], process)
    result = read_result(
        spark,
        paths["result"],
        "location string, batchid string, attendees bigint, numvaccines int, vaccinationdate date",
        "vaccinationdate",
    )
    return result.select(
        F.col("vaccinationdate").cast("date"),
        "location",
        "batchid",
        F.col("attendees").cast("long"),
        F.col("numvaccines").cast("int"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), over the table at rest

STREAM_DOSE_DEDUP_SQL = "SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients"

STREAM_DAILY_DOSE_COUNTS_SQL = """
SELECT vaccinationdate, CAST(count(*) AS BIGINT) AS doses, CAST(count(DISTINCT patientssno) AS BIGINT) AS patients
FROM (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients) GROUP BY vaccinationdate
"""

STREAM_SESSION_OVERUSE_SQL = """
WITH a AS (
  SELECT vaccinationdate, location, count(DISTINCT patientssno) AS attendees
  FROM vaccinepatients WHERE patientssno IS NOT NULL GROUP BY ALL
)
SELECT v.vaccinationdate, v.location, v.batchid, CAST(a.attendees AS BIGINT) AS attendees,
       CAST(b.numvaccines AS INTEGER) AS numvaccines
FROM vaccinations v JOIN vaccinebatch b ON b.batchid = v.batchid
JOIN a ON a.vaccinationdate = v.vaccinationdate AND a.location = v.location
WHERE a.attendees > b.numvaccines
"""
