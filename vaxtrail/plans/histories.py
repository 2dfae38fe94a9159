"""Histories of people and batches: which doses count, risk after doses, and where batches were."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date
from vaxtrail.plans.facts import DOSE_FACTS_CTE, REPAIRED_REPORTS_CTE, batched_doses, dose_facts_frame
from vaxtrail.sources.tables import tables_of


def vaccination_certificates(spark: SparkSession, source) -> DataFrame:
    """Which doses of every person count, when the course was complete and when a second dose is due.

    A dose counts when its product is known with its limits and it is the
    first to count or comes at least the product's minimum interval after the
    last one that counted.  Whether a dose counts so depends on the doses
    before it: each person's distinct doses are folded in order of date and site.
    Their number is bounded by the sessions a person can attend.  Output: ssno, counted,
    uncounted, complete_on, last_counted, next_due.
    """
    t = tables_of(spark, source)
    limits = t["productlimits"].select("vaccineid", "mininterval", "secondinterval", F.lit(True).alias("known"))
    doses = dose_facts_frame(t).join(t.patients.select(F.col("ssno").alias("patientssno")), "patientssno", "left_semi")
    doses = doses.join(limits, "vaccineid", "left")
    known = F.coalesce(F.col("known") & F.col("doses_required").isNotNull(), F.lit(False)).alias("known")
    dose = F.struct("vaccinationdate", "location", known, "mininterval", "secondinterval", "doses_required")
    folded = doses.groupBy("patientssno").agg(F.array_sort(F.collect_list(dose)).alias("doses"))
    start = F.expr("named_struct('counted', 0L, 'last', CAST(NULL AS DATE), 'second', CAST(NULL AS INT), 'complete', CAST(NULL AS DATE))")

    def take(state: Column, d: Column) -> Column:
        counts = d["known"] & (state["last"].isNull() | (F.datediff(d["vaccinationdate"], state["last"]) >= d["mininterval"]))
        number = state["counted"] + 1
        done = F.coalesce(state["complete"], F.when(number >= d["doses_required"], d["vaccinationdate"]))
        after = F.struct(
            number.alias("counted"), d["vaccinationdate"].alias("last"), d["secondinterval"].cast("int").alias("second"), done.alias("complete")
        )
        return F.when(counts, after).otherwise(state)

    folded = folded.select("patientssno", F.size("doses").cast("long").alias("all"), F.aggregate("doses", start, take).alias("end"))
    counted = F.coalesce("end.counted", F.lit(0).cast("long"))
    people = t.patients.select("ssno").join(folded, F.col("ssno") == F.col("patientssno"), "left")
    return people.select(
        "ssno",
        counted.alias("counted"),
        (F.coalesce("all", F.lit(0)) - counted).cast("long").alias("uncounted"),
        F.col("end.complete").alias("complete_on"),
        F.col("end.last").alias("last_counted"),
        F.when(F.col("end.complete").isNull(), F.date_add("end.last", F.col("end.second"))).alias("next_due"),
    )


def risk_window_rates(
    spark: SparkSession, source, start: str = "2021-01-04", end: str = "2022-07-02", days: int = 21
) -> DataFrame:
    """How often the same people report each symptom up to ``days`` days after a dose, and at other times.

    A date in the window of several doses is one risk day, and windows are cut
    to the period.  Only people with a dose who report something take part.
    Each person's distinct dose dates, bounded by the calendar, are gathered
    once.  Output per symptom: people, risk_reports, risk_days, control_reports,
    control_days, rate_ratio (null when a divisor is 0).
    """
    t = tables_of(spark, source)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    length = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    reports = t.diagnosis.select("patient", "symptom", repair_date("reportdate").alias("day")).where(F.col("day").between(first, last)).distinct()
    dates = t.vaccinepatients.groupBy(F.col("patientssno").alias("patient")).agg(F.array_sort(F.collect_set("vaccinationdate")).alias("dates"))

    def cover(state: Column, day: Column) -> Column:
        # Days of this window that no earlier one covered.
        opens = F.greatest(day, first, F.date_add(state["until"], 1))
        closes = F.least(F.date_add(day, days), last)
        return F.struct(
            (state["days"] + F.greatest(F.datediff(closes, opens) + 1, F.lit(0))).alias("days"),
            F.greatest(state["until"], closes).alias("until"),
        )

    none = F.struct(F.lit(0).alias("days"), F.date_sub(first, 1).alias("until"))
    people = dates.select("patient", "dates", F.aggregate("dates", none, cover)["days"].alias("risk"))
    at_risk = F.exists("dates", lambda day: F.datediff("day", day).between(0, days))
    each = reports.join(people, "patient").groupBy("symptom", "patient", "risk").agg(
        F.count_if(at_risk).alias("hits"), F.count_if(~at_risk).alias("others")
    )
    found = each.groupBy("symptom").agg(
        F.count("*").alias("people"), F.sum("hits").alias("risk_reports"), F.sum("risk").cast("long").alias("risk_days"),
        F.sum("others").alias("control_reports"), F.sum(length - F.col("risk")).cast("long").alias("control_days"),
    )
    whole = (F.col("risk_days") > 0) & (F.col("control_days") > 0) & (F.col("control_reports") > 0)
    ratio = (F.col("risk_reports") / F.col("risk_days")) / (F.col("control_reports") / F.col("control_days"))
    return found.withColumn("rate_ratio", F.when(whole, ratio))


def spoiled_batch_recall(spark: SparkSession, source) -> DataFrame:
    """Doses from batches that had been in transit for more days than their product tolerates.

    A batch's days in transit are added up to the day of each session, so it
    can be sound at one session and spoiled at a later one.  Legs that arrive
    before they depart add nothing; products without limits are left out.
    ``redosed`` tells whether the person has had a sound dose on a later day.
    """
    t = tables_of(spark, source)
    doses = batched_doses(t).where(F.col("patientssno").isNotNull())
    legs = t.transportationlog.distinct().select(
        "batchid", F.col("arrivaldate").alias("day"), F.greatest(F.datediff("arrivaldate", "departuredate"), F.lit(0)).alias("days")
    )
    sessions = t.vaccinations.select("batchid", F.col("vaccinationdate").alias("day"), F.lit(0).alias("days")).distinct()
    # One row per batch and day, so that the running sum sorts little.
    by_day = legs.union(sessions).groupBy("batchid", "day").agg(F.sum("days").alias("days"))
    so_far = F.sum("days").over(Window.partitionBy("batchid").orderBy("day"))
    transit = by_day.select("batchid", F.col("day").alias("vaccinationdate"), so_far.alias("transit_days"))
    limits = t["productlimits"].select("vaccineid", "transitdays")
    judged = doses.join(transit, ["batchid", "vaccinationdate"]).join(limits, "vaccineid")
    spoiled = F.col("transit_days") > F.col("transitdays")
    sound = judged.where(~spoiled).groupBy("patientssno").agg(F.max("vaccinationdate").alias("last_sound"))
    return judged.where(spoiled).join(sound, "patientssno", "left").select(
        "patientssno", "vaccinationdate", "location", "batchid", "vaccineid", F.col("transit_days").cast("long"),
        F.coalesce(F.col("last_sound") > F.col("vaccinationdate"), F.lit(False)).alias("redosed"),
    )


def session_batch_whereabouts(spark: SparkSession, source) -> DataFrame:
    """Whether the transport log puts the batch of every session at its site on its day.

    Departures and arrivals are counted along each batch's days, so sessions
    never meet all legs of their batch.  ``status`` is the first that holds of
    'unknown batch', 'in transit', 'no arrival', 'on site' and 'elsewhere';
    ``last_site`` is the session's own site where a latest arrival names it, else
    the smallest of the latest arrivals' sites.
    """
    t = tables_of(spark, source)
    legs = t.transportationlog.distinct()
    moving = legs.where(F.col("departuredate") < F.col("arrivaldate"))
    nowhere = F.lit(None).cast("string").alias("site")
    events = (
        # In transit from the day after departure to the day before arrival.
        moving.select("batchid", F.date_add("departuredate", 1).alias("day"), F.lit(1).alias("moves"), nowhere)
        .union(moving.select("batchid", "arrivaldate", F.lit(-1), nowhere))
        .union(legs.select("batchid", "arrivaldate", F.lit(0), "arrivaldestination"))
        .union(t.vaccinations.select("batchid", "vaccinationdate", F.lit(0), nowhere).distinct())
    )
    by_day = events.groupBy("batchid", "day").agg(F.sum("moves").alias("moves"), F.collect_set("site").alias("sites"))
    along = Window.partitionBy("batchid").orderBy("day")
    states = by_day.select(
        F.col("batchid").alias("batch"), "day", (F.sum("moves").over(along) > 0).alias("moving"),
        F.last(F.when(F.size("sites") > 0, F.col("sites")), ignorenulls=True).over(along).alias("sites"),
    )
    known = t.vaccinebatch.select(F.col("batchid").alias("known")).distinct()
    sessions = t.vaccinations.join(known, F.col("batchid") == F.col("known"), "left")
    sessions = sessions.join(states, (F.col("batchid") == F.col("batch")) & (F.col("vaccinationdate") == F.col("day")), "left")
    here = F.array_contains("sites", F.col("location"))
    status = (
        F.when(F.col("known").isNull(), "unknown batch").when(F.col("moving"), "in transit")
        .when(F.col("sites").isNull(), "no arrival").when(here, "on site").otherwise("elsewhere")
    )
    return sessions.select(
        "vaccinationdate", "location", "batchid", status.alias("status"),
        F.when(here, F.col("location")).otherwise(F.array_min("sites")).alias("last_site"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

VACCINATION_CERTIFICATES_SQL = f"""
WITH RECURSIVE {DOSE_FACTS_CTE},
d AS (
  SELECT f.patientssno, f.vaccinationdate AS day, l.mininterval, l.secondinterval, f.doses_required AS need,
         l.vaccineid IS NOT NULL AND f.doses_required IS NOT NULL AS known,
         row_number() OVER (PARTITION BY f.patientssno ORDER BY f.vaccinationdate, f.location) AS n
  FROM dose_facts f LEFT JOIN productlimits l ON l.vaccineid = f.vaccineid
  WHERE f.patientssno IN (SELECT ssno FROM patients)
),
walk AS (
  SELECT ssno, CAST(0 AS BIGINT) AS n, CAST(0 AS BIGINT) AS counted, CAST(NULL AS DATE) AS complete_on,
         CAST(NULL AS DATE) AS last_counted, CAST(NULL AS INTEGER) AS second
  FROM patients
  UNION ALL
  SELECT ssno, n, CASE WHEN takes THEN counted + 1 ELSE counted END,
         CASE WHEN takes AND complete_on IS NULL AND counted + 1 >= need THEN day ELSE complete_on END,
         CASE WHEN takes THEN day ELSE last_counted END, CASE WHEN takes THEN secondinterval ELSE second END
  FROM (
    SELECT w.ssno, d.n, w.counted, w.complete_on, w.last_counted, w.second, d.day, d.need, d.secondinterval,
           d.known AND (w.last_counted IS NULL OR d.day - w.last_counted >= d.mininterval) AS takes
    FROM walk w JOIN d ON d.patientssno = w.ssno AND d.n = w.n + 1
  )
)
SELECT ssno, max(counted) AS counted, max(n) - max(counted) AS uncounted, arg_max_null(complete_on, n) AS complete_on,
       arg_max_null(last_counted, n) AS last_counted,
       CASE WHEN arg_max_null(complete_on, n) IS NULL THEN arg_max_null(last_counted, n) + arg_max_null(second, n) END AS next_due
FROM walk GROUP BY ssno
"""

RISK_WINDOW_RATES_SQL = f"""
WITH {REPAIRED_REPORTS_CTE},
r AS (
  SELECT DISTINCT patient, symptom, reportdate AS day FROM repaired
  WHERE reportdate BETWEEN DATE '2021-01-04' AND DATE '2022-07-02' AND patient IN (SELECT patientssno FROM vaccinepatients)
),
risk AS (
  SELECT DISTINCT patientssno AS patient, CAST(vaccinationdate + k.n AS DATE) AS day
  FROM vaccinepatients, (SELECT CAST(unnest(range(22)) AS INTEGER) AS n) k
  WHERE vaccinationdate + k.n BETWEEN DATE '2021-01-04' AND DATE '2022-07-02'
),
days AS (SELECT patient, count(*) AS n FROM risk GROUP BY patient),
each AS (
  SELECT r.symptom, r.patient, count(k.day) AS hits, count(*) - count(k.day) AS others, coalesce(any_value(d.n), 0) AS risk
  FROM r LEFT JOIN risk k ON k.patient = r.patient AND k.day = r.day LEFT JOIN days d ON d.patient = r.patient GROUP BY ALL
),
s AS (
  SELECT symptom, count(*) AS people, sum(hits) AS a, sum(risk) AS da, sum(others) AS b, sum(545 - risk) AS db FROM each GROUP BY symptom
)
SELECT symptom, people, CAST(a AS BIGINT) AS risk_reports, CAST(da AS BIGINT) AS risk_days, CAST(b AS BIGINT) AS control_reports,
       CAST(db AS BIGINT) AS control_days, CASE WHEN da > 0 AND db > 0 AND b > 0 THEN (a / da) / (b / db) END AS rate_ratio
FROM s
"""

SPOILED_BATCH_RECALL_SQL = f"""
WITH {DOSE_FACTS_CTE},
legs AS (SELECT DISTINCT * FROM transportationlog),
judged AS (
  SELECT f.*, l.transitdays, CAST(coalesce((
    SELECT sum(greatest(g.arrivaldate - g.departuredate, 0)) FROM legs g
    WHERE g.batchid = f.batchid AND g.arrivaldate <= f.vaccinationdate), 0) AS BIGINT) AS transit_days
  FROM dose_facts f JOIN productlimits l ON l.vaccineid = f.vaccineid WHERE f.patientssno IS NOT NULL AND f.has_batch
)
SELECT patientssno, vaccinationdate, location, batchid, vaccineid, transit_days,
       EXISTS (SELECT 1 FROM judged o WHERE o.patientssno = j.patientssno AND o.vaccinationdate > j.vaccinationdate
               AND o.transit_days <= o.transitdays) AS redosed
FROM judged j WHERE transit_days > transitdays
"""

SESSION_BATCH_WHEREABOUTS_SQL = """
WITH a AS (
  SELECT v.vaccinationdate, v.location, v.batchid, l.arrivaldestination AS site,
         rank() OVER (PARTITION BY v.vaccinationdate, v.location, v.batchid ORDER BY l.arrivaldate DESC) AS place
  FROM (SELECT DISTINCT * FROM vaccinations) v JOIN transportationlog l ON l.batchid = v.batchid AND l.arrivaldate <= v.vaccinationdate
),
b AS (
  SELECT vaccinationdate, location, batchid, bool_or(site = location) AS here, min(site COLLATE "C") AS site
  FROM a WHERE place = 1 GROUP BY ALL
)
SELECT v.vaccinationdate, v.location, v.batchid,
  CASE WHEN v.batchid NOT IN (SELECT batchid FROM vaccinebatch) THEN 'unknown batch'
       WHEN EXISTS (SELECT 1 FROM transportationlog l WHERE l.batchid = v.batchid AND l.departuredate < v.vaccinationdate
                    AND l.arrivaldate > v.vaccinationdate) THEN 'in transit'
       WHEN b.batchid IS NULL THEN 'no arrival' WHEN b.here THEN 'on site' ELSE 'elsewhere' END AS status,
  CASE WHEN b.here THEN v.location ELSE b.site END AS last_site
FROM vaccinations v LEFT JOIN b ON b.vaccinationdate = v.vaccinationdate AND b.location = v.location AND b.batchid = v.batchid
"""
