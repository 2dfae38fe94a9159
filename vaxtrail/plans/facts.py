"""Shared building blocks: distinct doses, dose facts and repaired reports.

The central join path of the programme data is
dose -> session on (vaccinationdate, location) -> batch on batchid ->
product on vaccineid.  ``dose_facts`` builds it once for every analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date, repair_date_rule
from vaxtrail.sources.sinks import write_version
from vaxtrail.sources.tables import Tables, tables_of

DOSE_KEY = ["vaccinationdate", "location", "patientssno"]
# Tasks that the doses of one session are spread over, at most.
SHARES = 8
# Name under which a Tables object serves stored dose facts.
STORED_DOSE_FACTS = "dose_facts"


def distinct_doses(t: Tables) -> DataFrame:
    """Distinct dose records: exact repeats count once, null patients kept."""
    return t.vaccinepatients.select(*DOSE_KEY).distinct()


def dose_facts_frame(t: Tables, with_batch_flag: bool = False) -> DataFrame:
    """Every distinct dose with its session's batch, product and course length.

    Sessions, batches and products are joined to each other before they meet
    the doses.  The doses are shuffled once, by session and a share of its
    people: that is enough to find repeated doses and to look up the session
    in a hash table, without a sort.  Every session is sent to each of its
    ``SHARES``, so one holding many doses is split across tasks.
    """
    cols = ["patientssno", "vaccinationdate", "location", "batchid", "vaccineid", "doses_required"]
    if t.has(STORED_DOSE_FACTS):
        stored = t[STORED_DOSE_FACTS]
        return stored.select(*cols, "batch_known") if with_batch_flag else stored.select(*cols)
    batches = t.vaccinebatch.select("batchid", "vaccineid", F.lit(True).alias("__batch_known"))
    products = t.vaccinetype.select(F.col("id").alias("vaccineid"), F.col("doses").alias("doses_required"))
    sessions = (
        t.vaccinations.select("vaccinationdate", "location", "batchid")
        .join(batches, "batchid", "left")
        .join(products, "vaccineid", "left")
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__share")
    session = ["vaccinationdate", "location", "__share"]
    share = F.pmod(F.xxhash64("patientssno"), F.lit(SHARES)).cast("int")
    doses = t.vaccinepatients.select(*DOSE_KEY, share.alias("__share")).repartition(*session).distinct()
    facts = doses.join(sessions.select("*", shares).hint("shuffle_hash"), session, "left")
    if with_batch_flag:
        cols.append(F.coalesce(F.col("__batch_known"), F.lit(False)).alias("batch_known"))
    return facts.select(*cols)


def dose_facts(spark: SparkSession, source) -> DataFrame:
    """Attach to every distinct dose record its session's batch, product and course length.

    One row per distinct vaccinepatients row, matched or not: batchid is
    null without a session, vaccineid null without a session or a known
    batch, doses_required null for a product missing from vaccinetype.
    """
    return dose_facts_frame(tables_of(spark, source)).select(
        "patientssno",
        "vaccinationdate",
        "location",
        "batchid",
        "vaccineid",
        F.col("doses_required").cast("int"),
    )


def store_dose_facts(spark: SparkSession, source, target: str) -> Tables:
    """Compute the dose facts once, store them, and return tables that reuse them.

    The facts are written as a new version of the table at ``target``,
    range-partitioned and sorted by vaccinationdate, so date filters skip
    files.  Every analysis run on the returned
    ``Tables`` reads the stored facts instead of joining doses to sessions
    again, which at scale saves a shuffle of the dose table per analysis.
    """
    t = tables_of(spark, source)
    facts = dose_facts_frame(t, with_batch_flag=True)
    # The hash splits a date that holds very many doses over several tasks.
    clustered = facts.repartitionByRange("vaccinationdate", F.xxhash64(*facts.columns)).sortWithinPartitions("vaccinationdate")
    return t.with_frame(STORED_DOSE_FACTS, write_version(clustered, target))


def batched_doses(t: Tables) -> DataFrame:
    """Dose facts that have a session and a batch known to vaccinebatch."""
    return dose_facts_frame(t, with_batch_flag=True).filter(F.col("batch_known")).drop("batch_known")


def repaired_reports(t: Tables) -> DataFrame:
    """Symptom reports with the raw date text, its repaired date and the rule that fired."""
    d = t.diagnosis
    return d.select(
        "patient",
        "symptom",
        F.col("reportdate").alias("reportdate_raw"),
        repair_date("reportdate").alias("reportdate"),
        repair_date_rule("reportdate").alias("rule"),
    )


def repair_report_dates(spark: SparkSession, source) -> DataFrame:
    """Turn each raw report-date text into a date, naming the repair rule that fired.

    One row per diagnosis row, repeats kept.  Rules, first match wins:
    ``parsed`` (a real YYYY-M-D date), ``serial`` (five digits: days after
    1899-12-30), ``rolled`` (YYYY-M-D shape but no such day: day 1 of the next
    month, or 1 January of the next year from month 12 on), ``invalid``
    (other text, null date) and ``missing`` (null text).
    """
    return repaired_reports(tables_of(spark, source))


# Reference SQL (DuckDB) shared by the analyses' own tests.

# Distinct doses joined to session, batch and product; has_batch marks a known batch.
DOSE_FACTS_CTE = """
dose_facts AS (
  SELECT d.patientssno, d.vaccinationdate, d.location, s.batchid, b.vaccineid,
         CAST(vt.doses AS INTEGER) AS doses_required, b.batchid IS NOT NULL AS has_batch,
         b.expirationdate
  FROM (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients) d
  LEFT JOIN vaccinations s ON s.vaccinationdate = d.vaccinationdate AND s.location = d.location
  LEFT JOIN vaccinebatch b ON b.batchid = s.batchid
  LEFT JOIN vaccinetype vt ON vt.id = b.vaccineid
)"""

# Report-date repair by the same rules, with the parts of the text as integers.
REPAIRED_REPORTS_CTE = """
diag_parts AS (
  SELECT patient, symptom, reportdate AS reportdate_raw,
         regexp_full_match(reportdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS ymd,
         regexp_full_match(reportdate, '[0-9]{5}') AS serial,
         TRY_CAST(split_part(reportdate, '-', 1) AS INTEGER) AS y,
         TRY_CAST(split_part(reportdate, '-', 2) AS INTEGER) AS m,
         TRY_CAST(split_part(reportdate, '-', 3) AS INTEGER) AS d
  FROM diagnosis
),
diag_flags AS (
  SELECT *, coalesce(ymd AND m BETWEEN 1 AND 12 AND d >= 1
            AND d <= day(last_day(make_date(y, least(greatest(m, 1), 12), 1))), false) AS real_date
  FROM diag_parts
),
repaired AS (
  SELECT patient, symptom, reportdate_raw,
    CASE
      WHEN reportdate_raw IS NULL THEN NULL
      WHEN real_date THEN make_date(y, m, d)
      WHEN serial THEN CAST(DATE '1899-12-30' + TRY_CAST(reportdate_raw AS INTEGER) AS DATE)
      WHEN ymd THEN CASE WHEN m < 12 THEN make_date(y, greatest(m, 0) + 1, 1) ELSE make_date(y + 1, 1, 1) END
      ELSE NULL
    END AS reportdate,
    CASE
      WHEN reportdate_raw IS NULL THEN 'missing'
      WHEN real_date THEN 'parsed'
      WHEN serial THEN 'serial'
      WHEN ymd THEN 'rolled'
      ELSE 'invalid'
    END AS rule
  FROM diag_flags
)"""

DOSE_FACTS_SQL = f"""
WITH {DOSE_FACTS_CTE}
SELECT patientssno, vaccinationdate, location, batchid, vaccineid, doses_required FROM dose_facts
"""

REPAIR_REPORT_DATES_SQL = f"""
WITH {REPAIRED_REPORTS_CTE}
SELECT patient, symptom, reportdate_raw, reportdate, rule FROM repaired
"""
