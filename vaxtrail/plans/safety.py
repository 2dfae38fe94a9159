"""Safety analyses: critical reports, symptom frequencies and single-dose cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.functions.dates import age_in_years
from vaxtrail.functions.labels import age_group, case_indicator, decimal_ratio, frequency_label
from vaxtrail.operators.relational import join_group_total, on_or_after_join, value_counts
from vaxtrail.operators.stats import group_histogram, pairwise_proportion_tests
from vaxtrail.operators.topk import top_k_per_group
from vaxtrail.plans.facts import (
    DOSE_FACTS_CTE,
    REPAIRED_REPORTS_CTE,
    batched_doses,
    dose_facts_frame,
    repaired_reports,
)
from vaxtrail.session import scratch_path
from vaxtrail.sources.sinks import write_version
from vaxtrail.sources.tables import Tables, tables_of

DEFAULT_AFTER = "2021-05-10"


# Names under which a Tables object serves the stored dose histories and symptom reports.
STORED_HISTORY, STORED_SYMPTOMS = "patient_dose_history", "patient_symptoms"


def _dated_reports(t: Tables) -> DataFrame:
    """Reports whose repaired date is known; others never meet a date condition."""
    return repaired_reports(t).filter(F.col("reportdate").isNotNull())


def _critical_names(t: Tables) -> DataFrame:
    return t.symptoms.filter(F.col("criticality") == 1).select(F.col("name").alias("symptom"))


# ---------------------------------------------------------------- critical reports


def critical_patients_frame(t: Tables, after: str = DEFAULT_AFTER) -> DataFrame:
    reports = repaired_reports(t).filter(F.col("reportdate") > F.lit(after).cast("date"))
    return reports.join(_critical_names(t), "symptom", "left_semi").select("patient")


def critical_patients(spark: SparkSession, source, after: str = DEFAULT_AFTER) -> DataFrame:
    """The patient of every critical symptom report dated strictly after ``after``.

    One row per report (repeats kept), whether or not the patient is known.
    """
    return critical_patients_frame(tables_of(spark, source), after)


def critical_patient_doses(spark: SparkSession, source, after: str = DEFAULT_AFTER) -> DataFrame:
    """Every dose (with batch and product) given to the patient of each critical report.

    A patient with k critical reports and m doses gives k*m rows; doses are
    not limited by date.  Doses need a session, a known batch and a product
    listed in vaccinetype.
    """
    t = tables_of(spark, source)
    crit = critical_patients_frame(t, after)
    # Few people have critical reports: only their doses look for a session.
    theirs = t.vaccinepatients.join(crit.select(F.col("patient").alias("patientssno")), "patientssno", "left_semi")
    doses = batched_doses(t.with_frame("vaccinepatients", theirs)).join(
        t.vaccinetype.select(F.col("id").alias("vaccineid")), "vaccineid", "left_semi"
    )
    return crit.join(doses, crit["patient"] == doses["patientssno"], "inner").select(
        "patient", "batchid", "vaccineid", "vaccinationdate", "location"
    )


# ---------------------------------------------------------------- reports with demographics


def patient_symptoms_frame(t: Tables) -> DataFrame:
    """Reports with their reporter's demographics; read from the stored table where ``t`` serves it."""
    if t.has(STORED_SYMPTOMS):
        return t[STORED_SYMPTOMS]
    people = t.patients.select(F.col("ssno").alias("__ssno"), "gender", "dateofbirth")
    reports = repaired_reports(t)
    joined = reports.join(people, reports["patient"] == people["__ssno"], "left")
    return joined.select(
        F.col("patient").alias("ssno"),
        "gender",
        "dateofbirth",
        "symptom",
        F.col("reportdate").alias("diagnosisdate"),
    )


def patient_symptoms(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every symptom report with the reporter's gender and birth date, stored as a table.

    Unknown reporters keep their report with null demographics.  The result
    is stored as a new version of the table at ``target`` (default:
    ``derived/patientsymptoms`` below the shared checkpoint folder) and read
    back from there.
    """
    df = patient_symptoms_frame(tables_of(spark, source))
    path = target or scratch_path(spark, "derived", "patientsymptoms")
    return write_version(df, path)


def top_symptoms_by_gender(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The k most reported symptoms among 'F' and among 'M' reporters, counting reports.

    Ties are broken by symptom name; other gender values are left out.
    """
    reports = patient_symptoms_frame(tables_of(spark, source)).filter(F.col("gender").isin("F", "M"))
    top = top_k_per_group(reports, ["gender"], "symptom", k)
    return top.select("gender", "symptom", F.col("count").cast("long"), "rank")


def symptom_report_counts(spark: SparkSession, source) -> DataFrame:
    """Reports and distinct reporters per symptom as stored, largest first."""
    d = tables_of(spark, source).diagnosis
    return (
        d.groupBy("symptom")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("patient").alias("patients"))
        .orderBy(F.desc("reports"), F.asc("symptom"))
    )


# ---------------------------------------------------------------- symptom frequency


def _frequency_output(counts: DataFrame) -> DataFrame:
    """Round count / doses (both columns of ``counts``) half away from zero; order by product."""
    out = counts.select(
        F.col("vaccineid").alias("id"),
        "symptom",
        F.col("count").cast("long").alias("count"),
        decimal_ratio("count", "doses", 2).alias("frequency"),
    )
    return out.filter(F.col("count") > 0).orderBy("id", F.desc("count"), "symptom")


def symptom_frequency_frame(t: Tables) -> DataFrame:
    doses = batched_doses(t).join(t.vaccinetype.select(F.col("id").alias("vaccineid")), "vaccineid", "left_semi")
    # Both sides are first reduced to counts per (person, product or symptom,
    # day): partial aggregation shrinks a hot person on the map side, and the
    # pairs below are then bounded by the number of days, not of records.
    dose_days = doses.groupBy("patientssno", "vaccineid", "vaccinationdate").agg(F.count(F.lit(1)).alias("nd"))
    report_days = (
        _dated_reports(t)
        .filter(F.col("patient").isNotNull())
        .groupBy("patient", "symptom", "reportdate")
        .agg(F.count(F.lit(1)).alias("nr"))
    )
    pairs = dose_days.join(
        report_days,
        # Null-safe, so that no filter sets these doses apart from those of the
        # totals: both then read one shuffle.  No report here lacks a patient.
        dose_days["patientssno"].eqNullSafe(report_days["patient"])
        & (report_days["reportdate"] >= dose_days["vaccinationdate"]),
    )
    counts = pairs.groupBy("vaccineid", "symptom").agg(F.sum(F.col("nd") * F.col("nr")).alias("count"))
    # Each product's dose count, summed from the per-day counts, is the denominator.
    return _frequency_output(join_group_total(counts, dose_days, ["vaccineid"], "doses", weight="nd"))


def symptom_frequency(spark: SparkSession, source) -> DataFrame:
    """Per product and symptom: reports on or after a dose of the product, over its doses.

    A (dose, report) pair counts when the report is the dose's person's and
    is dated on or after the dose; repeated reports each count, and a report
    counts once per earlier dose, so a frequency can exceed 1.  Frequency is
    rounded half away from zero to two decimals.  Ordered by product, then
    count descending.
    """
    return symptom_frequency_frame(tables_of(spark, source))


def symptom_frequency_by_age_band(spark: SparkSession, source) -> DataFrame:
    """Symptom frequency per product and age band at the dose.

    As ``symptom_frequency``, with doses split by the person's age band on
    the dose date (0-10, 10-20, 20-40, 40-60, 60+; null for an unknown
    person, a missing birth date or an age outside the bands, kept as its
    own group).  The denominator is the doses of that product and band.
    Output: id, agegroup, symptom, count, frequency; ordered by product,
    band, then count descending.
    """
    t = tables_of(spark, source)
    doses = batched_doses(t).join(t.vaccinetype.select(F.col("id").alias("vaccineid")), "vaccineid", "left_semi")
    people = t.patients.select(F.col("ssno").alias("patientssno"), "dateofbirth")
    banded = doses.join(people, "patientssno", "left").withColumn(
        "agegroup", age_group(age_in_years(F.col("dateofbirth"), F.col("vaccinationdate")))
    )
    dose_days = banded.groupBy("patientssno", "vaccineid", "agegroup", "vaccinationdate").agg(
        F.count(F.lit(1)).alias("nd")
    )
    report_days = (
        _dated_reports(t)
        .filter(F.col("patient").isNotNull())
        .groupBy("patient", "symptom", "reportdate")
        .agg(F.count(F.lit(1)).alias("nr"))
    )
    pairs = dose_days.join(
        report_days,
        # Null-safe, so that no filter sets these doses apart from those of the
        # totals: both then read one shuffle.  No report here lacks a patient.
        dose_days["patientssno"].eqNullSafe(report_days["patient"])
        & (report_days["reportdate"] >= dose_days["vaccinationdate"]),
    )
    keys = ["vaccineid", "agegroup"]
    counts = pairs.groupBy(*keys, "symptom").agg(F.sum(F.col("nd") * F.col("nr")).alias("count"))
    totals = dose_days.groupBy(*keys).agg(F.sum("nd").alias("doses"))
    joined = counts.join(totals, [counts[k].eqNullSafe(totals[k]) for k in keys]).select(
        counts["vaccineid"], counts["agegroup"], "symptom", "count", "doses"
    )
    out = joined.select(
        F.col("vaccineid").alias("id"),
        "agegroup",
        "symptom",
        F.col("count").cast("long").alias("count"),
        decimal_ratio("count", "doses", 2).alias("frequency"),
    )
    return out.filter(F.col("count") > 0).orderBy("id", "agegroup", F.desc("count"), "symptom")


def symptom_frequency_site_mode_frame(t: Tables) -> DataFrame:
    """Frequency with doses joined to every session of the same site (any date).

    A chain runs product -> batch -> session -> dose at the session's site on
    any date; a step without a match ends the chain with nulls and still
    counts once.  The chains are never materialised (they grow with
    sessions x doses per site).  Instead:

    * doses per product = sum over its sessions of max(doses at the site, 1),
      plus one for each batch without a session and each product without a
      batch;
    * for the numerator, reports are weighted by how many dose rows their
      person has at each site, summed per (site, symptom, day), and every
      session takes the suffix sum of those weights from its own date on --
      a running sum over one window per (site, symptom) of aggregated rows.
    """
    # Doses without a site meet no session.
    doses = t.vaccinepatients.select("vaccinationdate", "location", "patientssno").where("location is not null").distinct()
    person_site = doses.groupBy("location", "patientssno").agg(F.count(F.lit(1)).alias("n_site"))
    products = t.vaccinetype.select(F.col("id").alias("vaccineid"))
    batches = t.vaccinebatch.select("batchid", "vaccineid").join(products, "vaccineid", "left_semi")
    sessions = t.vaccinations.select(F.col("vaccinationdate").alias("sdate"), "location", "batchid").join(
        batches, "batchid", "inner"
    )
    site_doses = person_site.groupBy("location").agg(F.sum("n_site").alias("site_doses"))

    # Denominator.
    session_chains = (
        sessions.join(site_doses, "location", "left")
        .groupBy("vaccineid")
        .agg(F.sum(F.greatest(F.coalesce("site_doses", F.lit(0)), F.lit(1))).alias("chains"))
    )
    unused_batches = (
        batches.join(t.vaccinations.select("batchid"), "batchid", "left_anti")
        .groupBy("vaccineid")
        .agg(F.count(F.lit(1)).alias("chains"))
    )
    empty_products = products.join(batches, "vaccineid", "left_anti").withColumn("chains", F.lit(1).cast("long"))
    per_product = (
        session_chains.unionByName(unused_batches)
        .unionByName(empty_products)
        .groupBy("vaccineid")
        .agg(F.sum("chains").alias("doses"))
    )

    # Numerator.
    report_days = (
        _dated_reports(t)
        .filter(F.col("patient").isNotNull())
        .groupBy("patient", "symptom", "reportdate")
        .agg(F.count(F.lit(1)).alias("nr"))
    )
    weights = (
        # Null-safe, so that the site totals above can read the same shuffle.
        person_site.join(report_days, person_site["patientssno"].eqNullSafe(report_days["patient"]))
        .groupBy("location", "symptom", F.col("reportdate").alias("day"))
        .agg(F.sum(F.col("n_site") * F.col("nr")).alias("w"))
    )
    # With their sums, these groups come from the same shuffle as the weights.
    site_symptoms = weights.groupBy("location", "symptom").agg(F.sum("w").alias("all")).where("all > 0").drop("all")
    session_rows = (
        sessions.join(site_symptoms, "location")
        .select("location", "symptom", F.col("sdate").alias("day"), "vaccineid", F.lit(None).cast("long").alias("w"))
        .withColumn("__kind", F.lit(1))
    )
    weight_rows = weights.select(
        "location", "symptom", "day", F.lit(None).cast("string").alias("vaccineid"), "w"
    ).withColumn("__kind", F.lit(0))
    w = (
        Window.partitionBy("location", "symptom")
        .orderBy(F.desc("day"), F.asc("__kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix = session_rows.unionByName(weight_rows).withColumn("later", F.sum(F.coalesce("w", F.lit(0))).over(w))
    counts = (
        suffix.filter(F.col("__kind") == 1)
        .groupBy("vaccineid", "symptom")
        .agg(F.sum("later").alias("count"))
    )
    return _frequency_output(counts.join(per_product, "vaccineid"))


def symptom_frequency_site_mode(spark: SparkSession, source) -> DataFrame:
    """Symptom frequency with every dose at a session's site counted for that session.

    A variant of the programme's side-effect report that links a session to
    every dose at its site on any date (not only on the session's date), and
    whose denominator also counts chains that end early (an unused batch, a
    session without doses).  See ``symptom_frequency_site_mode_frame`` for
    how this is computed without building the chains.
    """
    return symptom_frequency_site_mode_frame(tables_of(spark, source))


def symptom_frequency_matrix(spark: SparkSession, source, inclusive: bool = True) -> DataFrame:
    """Frequency labels per symptom, one column per product id of vaccinetype.

    Labels: 'very common' from 0.10, 'common' from 0.05, 'rare' above 0,
    '-' otherwise or when the pair has no reports.  Only symptoms present in
    the frequency table appear.  The product ids (a small dimension table)
    are read to name the columns.
    """
    t = tables_of(spark, source)
    freq = symptom_frequency_frame(t)
    ids = sorted(r["id"] for r in t.vaccinetype.select("id").distinct().collect() if r["id"] is not None)
    labelled = freq.select("symptom", "id", frequency_label("frequency", inclusive).alias("label"))
    wide = labelled.groupBy("symptom").pivot("id", ids).agg(F.first("label"))
    return wide.fillna("-", subset=ids).select("symptom", *ids)


# ---------------------------------------------------------------- onset


def symptom_onset_days(spark: SparkSession, source) -> DataFrame:
    """Days from the latest dose on or before each report to the report, per product.

    Each distinct report with a repaired date is matched to its person's most
    recent dose on or before it (same-day doses: the smallest site).  This
    is an as-of join written as one ordered window per person over the union
    of doses and reports.  Both sides are first reduced to one row per
    (person, day) -- the day's first dose by site, and the day's report
    count -- so a window partition is bounded by the number of days even for
    a person holding a large share of all records.
    """
    t = tables_of(spark, source)
    doses = dose_facts_frame(t).filter(F.col("patientssno").isNotNull())
    reports = repaired_reports(Tables.from_frames(spark, {"diagnosis": t.diagnosis.distinct()}))
    reports = reports.filter(F.col("reportdate").isNotNull() & F.col("patient").isNotNull())
    dose_days = doses.groupBy(F.col("patientssno").alias("person"), F.col("vaccinationdate").alias("day")).agg(
        F.min(F.struct("location", "vaccineid")).alias("__first")
    )
    report_days = reports.groupBy(F.col("patient").alias("person"), F.col("reportdate").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    dose_rows = dose_days.select(
        "person", "day", F.lit(0).alias("__kind"), F.lit(None).cast("long").alias("n"),
        F.struct(F.col("day").alias("dose_day"), F.col("__first.vaccineid").alias("vaccineid")).alias("dose"),
    )
    report_rows = report_days.select(
        "person", "day", F.lit(1).alias("__kind"), "n",
        F.lit(None).cast("struct<dose_day:date,vaccineid:string>").alias("dose"),
    )
    # A dose on the report's own day sorts before the report.
    w = (
        Window.partitionBy("person")
        .orderBy(F.asc("day"), F.asc("__kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        dose_rows.unionByName(report_rows)
        .withColumn("latest", F.last("dose", ignorenulls=True).over(w))
        .filter((F.col("__kind") == 1) & F.col("latest").isNotNull())
    )
    gap = F.datediff("day", "latest.dose_day")
    return matched.groupBy(F.col("latest.vaccineid").alias("vaccineid")).agg(
        F.sum("n").cast("long").alias("reports"),
        (F.sum(F.col("n") * gap) / F.sum("n")).cast("double").alias("mean_days"),
        F.max(gap).cast("int").alias("max_days"),
        F.sum(F.when(gap == 0, F.col("n")).otherwise(0)).cast("long").alias("same_day"),
    )


# ---------------------------------------------------------------- single-dose cohort


def single_dose_cohort(t: Tables) -> DataFrame:
    """Patients with exactly one distinct dose, that dose's date and product, and their later reports.

    Output: ssno, date1, vaccinetype1, count_ (reports on or after date1).
    Where ``t`` serves stored dose histories and reports, only these are read.
    """
    if t.has(STORED_HISTORY) and t.has(STORED_SYMPTOMS):
        cohort = t[STORED_HISTORY].where("date1 is not null and date2 is null").select("ssno", "date1", "vaccinetype1")
        reports = t[STORED_SYMPTOMS].where("diagnosisdate is not null").select(F.col("ssno").alias("patient"), F.col("diagnosisdate").alias("reportdate"))
        return _later_reports(cohort, reports)
    facts = dose_facts_frame(t)
    per_person = facts.groupBy("patientssno").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("vaccinationdate").alias("date1"),
        F.max("vaccineid").alias("vaccinetype1"),
    )
    people = t.patients.select(F.col("ssno"))
    cohort = people.join(per_person.filter(F.col("__n") == 1), people["ssno"] == per_person["patientssno"]).select(
        "ssno", "date1", "vaccinetype1"
    )
    return _later_reports(cohort, _dated_reports(t).select("patient", "reportdate"))


def _later_reports(cohort: DataFrame, reports: DataFrame) -> DataFrame:
    """The cohort with everyone's number of reports on or after their dose."""
    later = on_or_after_join(cohort, reports, "ssno", "patient", "date1", "reportdate", how="left")
    return later.groupBy("ssno", "date1", "vaccinetype1").agg(F.count("patient").alias("count_"))


def single_dose_symptom_counts(spark: SparkSession, source) -> DataFrame:
    """For people with exactly one dose: reports made on or after it (0 if none)."""
    return single_dose_cohort(tables_of(spark, source)).select(
        "ssno", "date1", "vaccinetype1", F.col("count_").cast("long")
    )


def single_dose_cohort_sizes(spark: SparkSession, source) -> DataFrame:
    """Single-dose people per product of their dose, largest first."""
    return value_counts(single_dose_cohort(tables_of(spark, source)), "vaccinetype1")


def symptom_count_histogram(spark: SparkSession, source) -> DataFrame:
    """Per product, single-dose people with 0, 1, 2, 3 or 4 later reports; 5 or more fall in no bin."""
    cohort = single_dose_cohort(tables_of(spark, source)).filter(F.col("vaccinetype1").isNotNull())
    hist = group_histogram(cohort, "vaccinetype1", "count_", -0.5, 4.5, 5)
    return hist.select("vaccinetype1", "bin_lo", "bin_hi", F.col("count").alias("patients"))


def symptom_rate_tests(spark: SparkSession, source, alpha: float = 0.05) -> DataFrame:
    """Pairwise two-proportion z-tests of any-report shares among single-dose people.

    Groups are products; pairs are a > b.  Decisions use a Bonferroni level
    ``alpha / pairs``; ``small_sample`` flags any success or failure count of
    5 or less.
    """
    cohort = single_dose_cohort(tables_of(spark, source)).withColumn("outcome", case_indicator(F.col("count_") > 0))
    return pairwise_proportion_tests(cohort, "vaccinetype1", "outcome", alpha)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PRODUCT_DOSES = """
doses AS (SELECT * FROM dose_facts WHERE has_batch AND vaccineid IN (SELECT id FROM vaccinetype)),
per_product AS (SELECT vaccineid, count(*) AS doses FROM doses GROUP BY vaccineid)"""

_ROUNDED_FREQUENCY = "CAST(((200 * c.cnt + p.doses) // (2 * p.doses)) / 100.0 AS DECIMAL(20,2))"

SYMPTOM_FREQUENCY_SQL = f"""
WITH {DOSE_FACTS_CTE}, {REPAIRED_REPORTS_CTE}, {_PRODUCT_DOSES},
counts AS (
  SELECT d.vaccineid, r.symptom, count(*) AS cnt
  FROM doses d JOIN repaired r ON r.patient = d.patientssno AND r.reportdate >= d.vaccinationdate
  GROUP BY d.vaccineid, r.symptom
)
SELECT c.vaccineid AS id, c.symptom, CAST(c.cnt AS BIGINT) AS count, {_ROUNDED_FREQUENCY} AS frequency
FROM counts c JOIN per_product p ON p.vaccineid = c.vaccineid
ORDER BY id, count DESC, symptom
"""

SYMPTOM_FREQUENCY_BY_AGE_BAND_SQL = f"""
WITH {DOSE_FACTS_CTE}, {REPAIRED_REPORTS_CTE},
doses AS (
  SELECT d.*, p.dateofbirth,
    year(d.vaccinationdate) - year(p.dateofbirth)
      - CASE WHEN month(d.vaccinationdate) < month(p.dateofbirth)
              OR (month(d.vaccinationdate) = month(p.dateofbirth) AND day(d.vaccinationdate) < day(p.dateofbirth))
             THEN 1 ELSE 0 END AS age
  FROM dose_facts d LEFT JOIN patients p ON p.ssno = d.patientssno
  WHERE d.has_batch AND d.vaccineid IN (SELECT id FROM vaccinetype)
),
banded AS (
  SELECT *, CASE WHEN age >= 0 AND age < 10 THEN '0-10' WHEN age >= 10 AND age < 20 THEN '10-20'
                 WHEN age >= 20 AND age < 40 THEN '20-40' WHEN age >= 40 AND age < 60 THEN '40-60'
                 WHEN age >= 60 AND age < 200 THEN '60+' END AS agegroup
  FROM doses
),
per_band AS (SELECT vaccineid, agegroup, count(*) AS doses FROM banded GROUP BY ALL),
counts AS (
  SELECT b.vaccineid, b.agegroup, r.symptom, count(*) AS cnt
  FROM banded b JOIN repaired r ON r.patient = b.patientssno AND r.reportdate >= b.vaccinationdate
  GROUP BY ALL
)
SELECT c.vaccineid AS id, c.agegroup, c.symptom, CAST(c.cnt AS BIGINT) AS count,
       CAST(((200 * c.cnt + p.doses) // (2 * p.doses)) / 100.0 AS DECIMAL(20,2)) AS frequency
FROM counts c JOIN per_band p ON p.vaccineid = c.vaccineid AND p.agegroup IS NOT DISTINCT FROM c.agegroup
ORDER BY id, agegroup, count DESC, symptom
"""

SYMPTOM_FREQUENCY_SITE_MODE_SQL = f"""
WITH {REPAIRED_REPORTS_CTE},
vp AS (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients),
chains AS (
  SELECT vt.id AS vaccineid, s.vaccinationdate AS sdate, vp.patientssno
  FROM vaccinetype vt
  LEFT JOIN vaccinebatch b ON b.vaccineid = vt.id
  LEFT JOIN vaccinations s ON s.batchid = b.batchid
  LEFT JOIN vp ON vp.location = s.location
),
per_product AS (SELECT vaccineid, count(*) AS doses FROM chains GROUP BY vaccineid),
counts AS (
  SELECT ch.vaccineid, r.symptom, count(*) AS cnt
  FROM chains ch JOIN repaired r ON r.patient = ch.patientssno AND r.reportdate >= ch.sdate
  GROUP BY ch.vaccineid, r.symptom
)
SELECT c.vaccineid AS id, c.symptom, CAST(c.cnt AS BIGINT) AS count, {_ROUNDED_FREQUENCY} AS frequency
FROM counts c JOIN per_product p ON p.vaccineid = c.vaccineid
ORDER BY id, count DESC, symptom
"""

# Columns of the label matrix: the product ids of the programme's product table.
MATRIX_PRODUCTS = ["V01", "V02", "V03", "V04", "V05"]

_LABEL = (
    "CASE WHEN frequency >= 0.10 THEN 'very common' WHEN frequency >= 0.05 THEN 'common' "
    "WHEN frequency > 0 THEN 'rare' ELSE '-' END"
)

SYMPTOM_FREQUENCY_MATRIX_SQL = f"""
WITH f AS ({SYMPTOM_FREQUENCY_SQL.replace("ORDER BY id, count DESC, symptom", "")})
SELECT symptom, {", ".join(f"coalesce(max({_LABEL}) FILTER (WHERE id = '{p}'), '-') AS {p}" for p in MATRIX_PRODUCTS)}
FROM f GROUP BY symptom
"""

CRITICAL_PATIENTS_SQL = f"""
WITH {REPAIRED_REPORTS_CTE}
SELECT patient FROM repaired
WHERE reportdate > DATE '{DEFAULT_AFTER}'
  AND symptom IN (SELECT name FROM symptoms WHERE criticality = 1)
"""

CRITICAL_PATIENT_DOSES_SQL = f"""
WITH {REPAIRED_REPORTS_CTE}, {DOSE_FACTS_CTE},
crit AS (
  SELECT patient FROM repaired
  WHERE reportdate > DATE '{DEFAULT_AFTER}'
    AND symptom IN (SELECT name FROM symptoms WHERE criticality = 1)
)
SELECT c.patient, d.batchid, d.vaccineid, d.vaccinationdate, d.location
FROM crit c JOIN dose_facts d ON d.patientssno = c.patient
WHERE d.has_batch AND d.vaccineid IN (SELECT id FROM vaccinetype)
"""

PATIENT_SYMPTOMS_SQL = f"""
WITH {REPAIRED_REPORTS_CTE}
SELECT r.patient AS ssno, p.gender, p.dateofbirth, r.symptom, r.reportdate AS diagnosisdate
FROM repaired r LEFT JOIN patients p ON p.ssno = r.patient
"""

TOP_SYMPTOMS_BY_GENDER_SQL = """
WITH counted AS (
  SELECT p.gender, d.symptom, count(*) AS cnt
  FROM diagnosis d JOIN patients p ON p.ssno = d.patient
  WHERE p.gender IN ('F', 'M')
  GROUP BY p.gender, d.symptom
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY cnt DESC, symptom) AS rk FROM counted
)
SELECT gender, symptom, CAST(cnt AS BIGINT) AS count, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 3
"""

SYMPTOM_REPORT_COUNTS_SQL = """
SELECT symptom, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT patient) AS BIGINT) AS patients
FROM diagnosis GROUP BY symptom ORDER BY reports DESC, symptom
"""

_COHORT = f"""
{DOSE_FACTS_CTE}, {REPAIRED_REPORTS_CTE},
per_person AS (
  SELECT patientssno, count(*) AS n, min(vaccinationdate) AS date1, max(vaccineid) AS vaccinetype1
  FROM dose_facts GROUP BY patientssno
),
cohort AS (
  SELECT p.ssno, pp.date1, pp.vaccinetype1
  FROM patients p JOIN per_person pp ON pp.patientssno = p.ssno WHERE pp.n = 1
),
cohort_counts AS (
  SELECT c.ssno, c.date1, c.vaccinetype1,
         (SELECT count(*) FROM repaired r WHERE r.patient = c.ssno AND r.reportdate >= c.date1) AS count_
  FROM cohort c
)"""

SINGLE_DOSE_SYMPTOM_COUNTS_SQL = f"""
WITH {_COHORT}
SELECT ssno, date1, vaccinetype1, CAST(count_ AS BIGINT) AS count_ FROM cohort_counts
"""

SINGLE_DOSE_COHORT_SIZES_SQL = f"""
WITH {_COHORT}
SELECT vaccinetype1, CAST(count(*) AS BIGINT) AS count FROM cohort_counts
WHERE vaccinetype1 IS NOT NULL GROUP BY vaccinetype1 ORDER BY count DESC, vaccinetype1
"""

SYMPTOM_COUNT_HISTOGRAM_SQL = f"""
WITH {_COHORT},
products AS (SELECT DISTINCT vaccinetype1 FROM cohort_counts WHERE vaccinetype1 IS NOT NULL),
bins AS (SELECT b, b - 0.5 AS lo, b + 0.5 AS hi FROM range(0, 5) t(b))
SELECT p.vaccinetype1, CAST(bins.lo AS DOUBLE) AS bin_lo, CAST(bins.hi AS DOUBLE) AS bin_hi,
       CAST((SELECT count(*) FROM cohort_counts c
             WHERE c.vaccinetype1 = p.vaccinetype1 AND c.count_ = bins.b) AS BIGINT) AS patients
FROM products p, bins
"""

SYMPTOM_ONSET_DAYS_SQL = f"""
WITH {DOSE_FACTS_CTE},
reports AS (SELECT DISTINCT patient, symptom, reportdate FROM diagnosis),
diagnosis_distinct AS (SELECT * FROM reports),
{REPAIRED_REPORTS_CTE.replace("FROM diagnosis", "FROM diagnosis_distinct")},
matched AS (
  SELECT r.patient, r.symptom, r.reportdate_raw, r.reportdate,
         arg_min_null(d.vaccineid, (-epoch_ms(d.vaccinationdate), d.location)) AS vaccineid,
         max(d.vaccinationdate) AS dose_day
  FROM repaired r JOIN dose_facts d ON d.patientssno = r.patient AND d.vaccinationdate <= r.reportdate
  WHERE r.reportdate IS NOT NULL
  GROUP BY r.patient, r.symptom, r.reportdate_raw, r.reportdate
)
SELECT vaccineid, CAST(count(*) AS BIGINT) AS reports,
       CAST(avg(reportdate - dose_day) AS DOUBLE) AS mean_days,
       CAST(max(reportdate - dose_day) AS INTEGER) AS max_days,
       CAST(count(*) FILTER (WHERE reportdate = dose_day) AS BIGINT) AS same_day
FROM matched GROUP BY vaccineid
"""

# Two-sided normal tail for DuckDB, which has no erf: with x = z^2 / 2,
# p = 1 - exp(-x) * sum_{k=0}^{119} x^(k + 1/2) / Gamma(k + 3/2), and 0 beyond |z| = 8.
_NORMAL_TAIL = (
    "CASE WHEN z IS NULL THEN NULL WHEN z = 0 THEN 1.0 WHEN abs(z) > 8 THEN 0.0 ELSE 1 - exp(-z * z / 2) * "
    "(SELECT sum(exp((k + 0.5) * ln(z * z / 2) - lgamma(k + 1.5))) FROM range(0, 120) r(k)) END"
)

SYMPTOM_RATE_TESTS_SQL = f"""
WITH {_COHORT},
g AS (
  SELECT vaccinetype1 AS grp, count(*) AS n, sum(CASE WHEN count_ > 0 THEN 1 ELSE 0 END) AS x
  FROM cohort_counts WHERE vaccinetype1 IS NOT NULL GROUP BY vaccinetype1
),
pairs AS (
  SELECT a.grp AS group_a, b.grp AS group_b, a.n AS n_a, b.n AS n_b, a.x AS x_a, b.x AS x_b
  FROM g a JOIN g b ON a.grp > b.grp
),
rates AS (
  SELECT *, CAST(x_a AS DOUBLE) / n_a AS rate_a, CAST(x_b AS DOUBLE) / n_b AS rate_b,
         CAST(x_a + x_b AS DOUBLE) / (n_a + n_b) AS pooled
  FROM pairs
),
zs AS (
  SELECT *, CASE WHEN pooled > 0 AND pooled < 1
            THEN (rate_a - rate_b) / sqrt(pooled * (1 - pooled) * (1.0 / n_a + 1.0 / n_b)) END AS z
  FROM rates
),
ps AS (SELECT *, {_NORMAL_TAIL} AS p_value FROM zs)
SELECT group_a, group_b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, rate_a, rate_b, z, p_value,
       CASE WHEN p_value IS NOT NULL THEN p_value < 0.05 / (SELECT count(*) FROM pairs) END AS significant,
       (x_a <= 5 OR n_a - x_a <= 5 OR x_b <= 5 OR n_b - x_b <= 5) AS small_sample
FROM ps
"""
