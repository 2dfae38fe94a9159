"""Coverage analyses: course completion, dose histories, age bands and uptake curves."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import age_in_years
from vaxtrail.functions.labels import AGE_COLUMNS, AGE_LABELS, age_group, percent_label
from vaxtrail.operators.relational import filter_group_size
from vaxtrail.operators.reshape import crosstab_column_percent, crosstab_count, crosstab_total_percent
from vaxtrail.operators.windows import first_n_events, row_ordinal, running_sum
from vaxtrail.plans.facts import DOSE_FACTS_CTE, distinct_doses, dose_facts_frame
from vaxtrail.session import scratch_path
from vaxtrail.sources.sinks import write_version
from vaxtrail.sources.tables import Tables, tables_of

DEFAULT_AS_OF = "2021-06-01"
CUBE_FEATURES = ["month", "location", "vaccineid", "agegroup"]
PATIENT_COLUMNS = ["ssno", "name", "dateofbirth", "gender"]


# ---------------------------------------------------------------- course completion


def course_completion(spark: SparkSession, source) -> DataFrame:
    """Per patient and required course length: 1 when the doses received equal it.

    Dose rows are dose facts of known patients.  A patient mixing products
    with different course lengths gets one row per length; an extra dose
    gives 0; a patient without doses gets one row with null ``doses`` and 0.
    """
    t = tables_of(spark, source)
    facts = dose_facts_frame(t).select("patientssno", "doses_required")
    per_group = facts.groupBy("patientssno", "doses_required").agg(F.count(F.lit(1)).alias("__n"))
    people = t.patients.select(*PATIENT_COLUMNS)
    joined = people.join(per_group, people["ssno"] == per_group["patientssno"], "left")
    status = F.when(F.col("__n") == F.col("doses_required"), F.lit(1)).otherwise(F.lit(0))
    return joined.select(
        *PATIENT_COLUMNS,
        F.col("doses_required").cast("int").alias("doses"),
        status.cast("int").alias("vaccinationstatus"),
    )


# ---------------------------------------------------------------- dose histories


def patient_dose_history_frame(t: Tables, overflow: str = "ignore") -> DataFrame:
    facts = dose_facts_frame(t).select("patientssno", "vaccinationdate", "location", "vaccineid")
    people = t.patients.select("ssno")
    known = facts.where("patientssno is not null")
    if overflow == "error":
        # Only a known patient's third dose is an error; otherwise the join below is enough.
        known = known.join(people, known["patientssno"] == people["ssno"], "left_semi")
    firsts = first_n_events(known, "patientssno", ["vaccinationdate", "location"], ["vaccineid"], 2, overflow)
    joined = people.join(firsts, people["ssno"] == firsts["patientssno"], "left")
    return joined.select(
        "ssno",
        F.col("e1.vaccinationdate").alias("date1"),
        F.col("e1.vaccineid").alias("vaccinetype1"),
        F.col("e2.vaccinationdate").alias("date2"),
        F.col("e2.vaccineid").alias("vaccinetype2"),
    )


def patient_dose_history(spark: SparkSession, source, overflow: str = "ignore", target: str | None = None) -> DataFrame:
    """One row per patient with the date and product of the first and second dose.

    Doses are ordered by date, then site.  Later doses are left out; with
    ``overflow="error"`` a patient with a third dose fails the job instead and
    nothing is written.  The result is stored as a new
    version of the table at ``target`` (default ``derived/patientvaccineinfo``
    below the shared checkpoint folder) and read back from there.
    """
    df = patient_dose_history_frame(tables_of(spark, source), overflow)
    path = target or scratch_path(spark, "derived", "patientvaccineinfo")
    return write_version(df, path)


def two_dose_patients(spark: SparkSession, source) -> DataFrame:
    """Patients whose first two doses include a second dose with a known product."""
    hist = patient_dose_history_frame(tables_of(spark, source))
    return hist.filter(F.col("vaccinetype2").isNotNull())


def second_dose_follow_up(
    spark: SparkSession, source, max_days: int = 42, as_of: str = "2022-07-02"
) -> DataFrame:
    """People on a two-dose product whose second dose is late or overdue.

    From the dose histories (later doses ignored): the first dose's product
    needs two doses, and either the second dose came more than ``max_days``
    after the first ('late'), or there is none and ``as_of`` is more than
    ``max_days`` after the first ('overdue').  Output: ssno, vaccinetype1,
    date1, date2, gap_days (to the second dose, or to ``as_of``), status.
    """
    t = tables_of(spark, source)
    hist = patient_dose_history_frame(t)
    two_dose = t.vaccinetype.filter(F.col("doses") == 2).select(F.col("id").alias("vaccinetype1"))
    day = F.lit(as_of).cast("date")
    # A second dose after ``as_of`` had not come yet on that day.
    hist = hist.filter(F.col("date1") <= day).withColumn("date2", F.when(F.col("date2") <= day, F.col("date2")))
    gap = F.datediff(F.coalesce(F.col("date2"), day), F.col("date1"))
    status = F.when(F.col("date2").isNotNull(), F.lit("late")).otherwise(F.lit("overdue"))
    return (
        hist.join(two_dose, "vaccinetype1", "left_semi")
        .filter(gap > max_days)
        .select("ssno", "vaccinetype1", "date1", "date2", gap.cast("int").alias("gap_days"), status.alias("status"))
    )


def booster_due(spark: SparkSession, source, months: int = 6, as_of: str = "2022-07-02") -> DataFrame:
    """People whose latest dose is more than ``months`` months before ``as_of``, per age band and product.

    Doses after ``as_of`` do not count.  A person's latest dose is their greatest distinct dose record by date
    (then site), taken with a grouped maximum; its product may be null (no
    session or batch).  Age bands are at ``as_of``; a null band is its own
    group.  Output: agegroup, vaccineid, people.
    """
    t = tables_of(spark, source)
    day = F.lit(as_of).cast("date")
    facts = dose_facts_frame(t).select("patientssno", "vaccinationdate", "location", "vaccineid")
    facts = facts.filter(F.col("vaccinationdate") <= day)
    latest = facts.groupBy("patientssno").agg(
        F.max(F.struct("vaccinationdate", "location", "vaccineid")).alias("__last")
    )
    people = patient_age_groups_frame(t, as_of).select("ssno", "agegroup")
    due = latest.filter(F.col("__last.vaccinationdate") < F.add_months(day, -months)).join(
        people, F.col("patientssno") == F.col("ssno")
    )
    return due.groupBy("agegroup", F.col("__last.vaccineid").alias("vaccineid")).agg(
        F.count(F.lit(1)).alias("people")
    )


def dose_interval_summary(spark: SparkSession, source) -> DataFrame:
    """Days between first and second dose per (first product, second product) pair."""
    hist = patient_dose_history_frame(tables_of(spark, source))
    gap = F.datediff("date2", "date1")
    return (
        hist.filter(F.col("date1").isNotNull() & F.col("date2").isNotNull())
        .groupBy("vaccinetype1", "vaccinetype2")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.avg(gap).cast("double").alias("mean_days"),
            F.min(gap).cast("int").alias("min_days"),
            F.max(gap).cast("int").alias("max_days"),
        )
    )


def row_ordinal_index(spark: SparkSession, source) -> DataFrame:
    """Zero-based row number of every patient in ssno order, independent of input layout."""
    people = tables_of(spark, source).patients.select("ssno")
    return row_ordinal(people, "ssno").select("index", "ssno")


# ---------------------------------------------------------------- age bands and dose counts


def patient_age_groups_frame(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    age = age_in_years(F.col("dateofbirth"), F.lit(as_of).cast("date"))
    return t.patients.select(*PATIENT_COLUMNS, age_group(age).alias("agegroup"))


def patient_age_groups(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every patient banded by completed years at ``as_of``: 0-10, 10-20, 20-40, 40-60, 60+."""
    return patient_age_groups_frame(tables_of(spark, source), as_of)


def patient_dose_counts_frame(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    counts = (
        distinct_doses(t)
        .filter(F.col("patientssno").isNotNull())
        .groupBy("patientssno")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    people = patient_age_groups_frame(t, as_of)
    joined = people.join(counts, people["ssno"] == counts["patientssno"], "left")
    return joined.select(
        *PATIENT_COLUMNS, "agegroup", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("vaccinationstatus")
    )


def patient_dose_counts(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every patient's age band at ``as_of`` and number of distinct dose records (0 if none)."""
    return patient_dose_counts_frame(tables_of(spark, source), as_of)


def _coverage_percent(t: Tables, as_of: str) -> DataFrame:
    counts = patient_dose_counts_frame(t, as_of).filter(F.col("agegroup").isNotNull())
    return crosstab_column_percent(counts, ["vaccinationstatus"], "agegroup", AGE_LABELS, AGE_COLUMNS)


def coverage_by_age(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each dose count, the percentage of each age band's patients with that count."""
    wide = _coverage_percent(tables_of(spark, source), as_of)
    return wide.select("vaccinationstatus", *[F.col(c).cast("double") for c in AGE_COLUMNS])


def coverage_by_age_text(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The age-band coverage percentages as text such as '3.12%' or '50.0%'."""
    wide = _coverage_percent(tables_of(spark, source), as_of)
    return wide.select("vaccinationstatus", *[percent_label(F.col(c)).alias(c) for c in AGE_COLUMNS])


def coverage_of_population(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each dose count and age band, the percentage of all patients in that cell.

    The denominator counts every patient, including those without an age band.
    """
    t = tables_of(spark, source)
    counts = patient_dose_counts_frame(t, as_of)
    total = t.patients.select(F.count(F.lit(1))).scalar()
    banded = counts.filter(F.col("agegroup").isNotNull())
    wide = crosstab_total_percent(banded, ["vaccinationstatus"], "agegroup", AGE_LABELS, total, AGE_COLUMNS)
    return wide.select("vaccinationstatus", *[F.col(c).cast("double") for c in AGE_COLUMNS])


def coverage_by_gender_age(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Head counts by gender (as stored), dose count and age band."""
    counts = patient_dose_counts_frame(tables_of(spark, source), as_of).filter(
        F.col("gender").isNotNull() & F.col("agegroup").isNotNull()
    )
    wide = crosstab_count(counts, ["gender", "vaccinationstatus"], "agegroup", AGE_LABELS, AGE_COLUMNS)
    return wide.select("gender", "vaccinationstatus", *[F.col(c).cast("long") for c in AGE_COLUMNS])


# ---------------------------------------------------------------- uptake curves


def cumulative_vaccinations(spark: SparkSession, source, min_doses: int = 2) -> DataFrame:
    """Daily distinct vaccinated people and their running total, per series.

    Series 'all' uses every distinct dose record with a patient; 'two_dose'
    only the records of people with at least ``min_doses`` of them (all of
    their dates).  A person counts again on each of their dose dates.
    """
    t = tables_of(spark, source)
    doses = distinct_doses(t).filter(F.col("patientssno").isNotNull())
    repeat = filter_group_size(doses, ["patientssno"], min_doses)
    series = doses.withColumn("series", F.lit("all")).unionByName(repeat.withColumn("series", F.lit("two_dose")))
    daily = series.groupBy("series", F.col("vaccinationdate").alias("date")).agg(
        F.count_distinct("patientssno").alias("patients")
    )
    out = running_sum(daily, "date", "patients", ["series"], "cumulative_sum")
    return out.select("series", "date", F.col("patients").cast("long"), F.col("cumulative_sum").cast("long"))


def dose_statistics_cube(spark: SparkSession, source) -> DataFrame:
    """Doses and distinct people by month, site, product and age group, with every subtotal.

    ``grouped_by`` names the features a row stands for ('total' for none), so
    that a null in one of them means unknown.  Ages are those on the day of
    the dose.  Doses of any grouping add up to the total; people do not, as
    someone with several doses can be in several rows.
    """
    t = tables_of(spark, source)
    births = t.patients.select(F.col("ssno").alias("patientssno"), "dateofbirth")
    age = age_in_years("dateofbirth", "vaccinationdate")
    doses = dose_facts_frame(t).join(births, "patientssno", "left").select(
        F.trunc("vaccinationdate", "month").alias("month"), "location", "vaccineid", age_group(age).alias("agegroup"), "patientssno"
    )
    # A person's few rows meet in one task before each joins all sixteen groupings, so only totals are shuffled after that.
    doses = doses.groupBy(*CUBE_FEATURES, "patientssno").agg(F.count("*").alias("doses")).repartition("patientssno")
    groupings = [kept for n in range(len(CUBE_FEATURES) + 1) for kept in combinations(CUBE_FEATURES, n)]
    rows = F.array(*[
        F.struct(
            F.lit("+".join(kept) or "total").alias("grouped_by"),
            *[(F.col(f) if f in kept else F.lit(None).cast(doses.schema[f].dataType)).alias(f) for f in CUBE_FEATURES],
        )
        for kept in groupings
    ])
    people = doses.select("patientssno", "doses", F.inline(rows)).groupBy("grouped_by", *CUBE_FEATURES, "patientssno").agg(F.sum("doses").alias("doses"))
    return people.groupBy("grouped_by", *CUBE_FEATURES).agg(F.sum("doses").alias("doses"), F.count("patientssno").alias("people"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AGE_SQL = (
    "(year(DATE '{as_of}') - year(dateofbirth) - CASE WHEN month(DATE '{as_of}') < month(dateofbirth) "
    "OR (month(DATE '{as_of}') = month(dateofbirth) AND day(DATE '{as_of}') < day(dateofbirth)) THEN 1 ELSE 0 END)"
).format(as_of=DEFAULT_AS_OF)

_DOSE_COUNTS_CTE = f"""
aged AS (SELECT ssno, name, dateofbirth, gender, {_AGE_SQL} AS age FROM patients),
banded AS (
  SELECT ssno, name, dateofbirth, gender,
    CASE WHEN age >= 0 AND age < 10 THEN '0-10' WHEN age >= 10 AND age < 20 THEN '10-20'
         WHEN age >= 20 AND age < 40 THEN '20-40' WHEN age >= 40 AND age < 60 THEN '40-60'
         WHEN age >= 60 AND age < 200 THEN '60+' END AS agegroup
  FROM aged
),
dose_counts AS (
  SELECT patientssno, count(*) AS n
  FROM (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients)
  WHERE patientssno IS NOT NULL GROUP BY patientssno
),
pdc AS (
  SELECT b.*, CAST(coalesce(dc.n, 0) AS BIGINT) AS vaccinationstatus
  FROM banded b LEFT JOIN dose_counts dc ON dc.patientssno = b.ssno
)"""

PATIENT_AGE_GROUPS_SQL = f"WITH {_DOSE_COUNTS_CTE} SELECT ssno, name, dateofbirth, gender, agegroup FROM banded"

PATIENT_DOSE_COUNTS_SQL = f"WITH {_DOSE_COUNTS_CTE} SELECT * FROM pdc"


def _band_cells(cell: str) -> str:
    return ",\n  ".join(
        f"CAST({cell.format(label=label)} AS DOUBLE) AS {col}" for label, col in zip(AGE_LABELS, AGE_COLUMNS)
    )


COVERAGE_BY_AGE_SQL = f"""
WITH {_DOSE_COUNTS_CTE},
b AS (SELECT * FROM pdc WHERE agegroup IS NOT NULL),
band_total AS (SELECT agegroup, count(*) AS n FROM b GROUP BY agegroup),
cell AS (SELECT vaccinationstatus, agegroup, count(*) AS n FROM b GROUP BY ALL),
statuses AS (SELECT DISTINCT vaccinationstatus FROM b)
SELECT s.vaccinationstatus,
  {_band_cells("coalesce((SELECT 100.0 * c.n / bt.n FROM cell c JOIN band_total bt USING (agegroup) WHERE c.vaccinationstatus = s.vaccinationstatus AND c.agegroup = '{label}'), 0)")}
FROM statuses s
"""

def _percent_text(x: str) -> str:
    cents = f"CAST(round_even({x} * 100, 0) AS BIGINT)"
    return (
        f"(CAST({cents} // 100 AS VARCHAR) || '.' || CASE WHEN {cents} % 100 = 0 THEN '0' "
        f"WHEN {cents} % 10 = 0 THEN CAST(({cents} % 100) // 10 AS VARCHAR) "
        f"ELSE lpad(CAST({cents} % 100 AS VARCHAR), 2, '0') END || '%')"
    )


COVERAGE_BY_AGE_TEXT_SQL = f"""
WITH pct AS ({COVERAGE_BY_AGE_SQL})
SELECT vaccinationstatus, {", ".join(f"{_percent_text(c)} AS {c}" for c in AGE_COLUMNS)} FROM pct
"""

COVERAGE_OF_POPULATION_SQL = f"""
WITH {_DOSE_COUNTS_CTE},
b AS (SELECT * FROM pdc WHERE agegroup IS NOT NULL),
cell AS (SELECT vaccinationstatus, agegroup, count(*) AS n FROM b GROUP BY ALL),
statuses AS (SELECT DISTINCT vaccinationstatus FROM b)
SELECT s.vaccinationstatus,
  {_band_cells("coalesce((SELECT 100.0 * c.n / (SELECT count(*) FROM patients) FROM cell c WHERE c.vaccinationstatus = s.vaccinationstatus AND c.agegroup = '{label}'), 0)")}
FROM statuses s
"""

COVERAGE_BY_GENDER_AGE_SQL = f"""
WITH {_DOSE_COUNTS_CTE},
b AS (SELECT * FROM pdc WHERE agegroup IS NOT NULL AND gender IS NOT NULL)
SELECT gender, vaccinationstatus,
  {", ".join(f"CAST(count(*) FILTER (WHERE agegroup = '{label}') AS BIGINT) AS {col}" for label, col in zip(AGE_LABELS, AGE_COLUMNS))}
FROM b GROUP BY gender, vaccinationstatus
"""

COURSE_COMPLETION_SQL = f"""
WITH {DOSE_FACTS_CTE},
g AS (SELECT patientssno, doses_required, count(*) AS n FROM dose_facts GROUP BY ALL)
SELECT p.ssno, p.name, p.dateofbirth, p.gender, CAST(g.doses_required AS INTEGER) AS doses,
       CAST(CASE WHEN g.n = g.doses_required THEN 1 ELSE 0 END AS INTEGER) AS vaccinationstatus
FROM patients p LEFT JOIN g ON g.patientssno = p.ssno
"""

_HISTORY_CTE = f"""
{DOSE_FACTS_CTE},
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY patientssno ORDER BY vaccinationdate, location) AS rn
  FROM dose_facts d WHERE patientssno IN (SELECT ssno FROM patients)
),
history AS (
  SELECT p.ssno,
    max(r.vaccinationdate) FILTER (WHERE r.rn = 1) AS date1, max(r.vaccineid) FILTER (WHERE r.rn = 1) AS vaccinetype1,
    max(r.vaccinationdate) FILTER (WHERE r.rn = 2) AS date2, max(r.vaccineid) FILTER (WHERE r.rn = 2) AS vaccinetype2
  FROM patients p LEFT JOIN ranked r ON r.patientssno = p.ssno
  GROUP BY p.ssno
)"""

PATIENT_DOSE_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history"

TWO_DOSE_PATIENTS_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history WHERE vaccinetype2 IS NOT NULL"

SECOND_DOSE_FOLLOW_UP_SQL = f"""
WITH {_HISTORY_CTE},
g AS (
  SELECT h.*, CAST(coalesce(date2, DATE '2022-07-02') - date1 AS INTEGER) AS gap_days
  FROM history h WHERE vaccinetype1 IN (SELECT id FROM vaccinetype WHERE doses = 2)
)
SELECT ssno, vaccinetype1, date1, date2, gap_days,
       CASE WHEN date2 IS NOT NULL THEN 'late' ELSE 'overdue' END AS status
FROM g WHERE gap_days > 42
"""

BOOSTER_DUE_SQL = f"""
WITH {DOSE_FACTS_CTE},
{_DOSE_COUNTS_CTE.replace(DEFAULT_AS_OF, "2022-07-02")},
latest AS (
  SELECT patientssno, arg_max_null(vaccineid, (vaccinationdate, location)) AS vaccineid,
         max(vaccinationdate) AS last_date
  FROM dose_facts WHERE vaccinationdate <= DATE '2022-07-02' GROUP BY patientssno
)
SELECT b.agegroup, l.vaccineid, CAST(count(*) AS BIGINT) AS people
FROM latest l JOIN banded b ON b.ssno = l.patientssno
WHERE l.last_date < DATE '2022-07-02' - INTERVAL 6 MONTH
GROUP BY ALL
"""

DOSE_INTERVAL_SUMMARY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT vaccinetype1, vaccinetype2, CAST(count(*) AS BIGINT) AS people,
       CAST(avg(date2 - date1) AS DOUBLE) AS mean_days,
       CAST(min(date2 - date1) AS INTEGER) AS min_days, CAST(max(date2 - date1) AS INTEGER) AS max_days
FROM history WHERE date1 IS NOT NULL AND date2 IS NOT NULL
GROUP BY vaccinetype1, vaccinetype2
"""

ROW_ORDINAL_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ssno COLLATE "C") - 1 AS BIGINT) AS index, ssno FROM patients
"""

CUMULATIVE_VACCINATIONS_SQL = """
WITH d AS (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients WHERE patientssno IS NOT NULL),
repeaters AS (SELECT patientssno FROM d GROUP BY patientssno HAVING count(*) >= 2),
s AS (
  SELECT 'all' AS series, * FROM d
  UNION ALL
  SELECT 'two_dose' AS series, * FROM d WHERE patientssno IN (SELECT patientssno FROM repeaters)
),
daily AS (SELECT series, vaccinationdate AS date, count(DISTINCT patientssno) AS patients FROM s GROUP BY ALL)
SELECT series, date, CAST(patients AS BIGINT) AS patients,
       CAST(sum(patients) OVER (PARTITION BY series ORDER BY date) AS BIGINT) AS cumulative_sum
FROM daily
"""

DOSE_STATISTICS_CUBE_SQL = f"""
WITH {DOSE_FACTS_CTE},
aged AS (
  SELECT CAST(date_trunc('month', f.vaccinationdate) AS DATE) AS month, f.location, f.vaccineid, f.patientssno,
    year(f.vaccinationdate) - year(p.dateofbirth)
      - CASE WHEN strftime(f.vaccinationdate, '%m%d') < strftime(p.dateofbirth, '%m%d') THEN 1 ELSE 0 END AS age
  FROM dose_facts f LEFT JOIN patients p ON p.ssno = f.patientssno
),
banded AS (
  SELECT *, CASE WHEN age < 0 THEN NULL WHEN age < 10 THEN '0-10' WHEN age < 20 THEN '10-20' WHEN age < 40 THEN '20-40'
                 WHEN age < 60 THEN '40-60' WHEN age < 200 THEN '60+' END AS agegroup
  FROM aged
)
SELECT CASE WHEN grouping(month, location, vaccineid, agegroup) = 15 THEN 'total'
  ELSE concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(location) = 0 THEN 'location' END,
    CASE WHEN grouping(vaccineid) = 0 THEN 'vaccineid' END, CASE WHEN grouping(agegroup) = 0 THEN 'agegroup' END) END AS grouped_by,
  month, location, vaccineid, agegroup, count(*) AS doses, count(DISTINCT patientssno) AS people
FROM banded GROUP BY CUBE (month, location, vaccineid, agegroup)
"""
