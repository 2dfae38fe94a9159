"""How symptom reports come in, and what batches and products they point at."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date
from vaxtrail.plans.coverage import course_completion, coverage_by_age, patient_dose_history
from vaxtrail.plans.facts import DOSE_FACTS_CTE, REPAIRED_REPORTS_CTE, STORED_DOSE_FACTS, batched_doses, dose_facts_frame
from vaxtrail.plans.loading import load_run, published_tables
from vaxtrail.plans.logistics import stock_by_station_type
from vaxtrail.plans.safety import (
    STORED_HISTORY, STORED_SYMPTOMS, patient_symptoms, single_dose_cohort_sizes, symptom_count_histogram, symptom_frequency,
    symptom_rate_tests, top_symptoms_by_gender,
)
from vaxtrail.session import scratch_path
from vaxtrail.sources.sinks import write_version
from vaxtrail.sources.tables import Tables, tables_of


def _receipts(t: Tables) -> DataFrame:
    """Receipts with a report date: the Monday of its week, the day of receipt and the usable delay."""
    dated = t["reportreceipts"].select(repair_date("reportdate").alias("day"), F.col("receiveddate").alias("received")).where("day is not null")
    delay = F.datediff("received", "day")
    return dated.select(F.trunc("day", "week").alias("week_start"), "received", F.when(delay >= 0, delay).alias("delay"))


def reporting_delay(spark: SparkSession, source) -> DataFrame:
    """Per week of the report date, how many days reports took to come in.

    Output: week_start, reports, unusable (no day of receipt, or one before the
    report), and over the others median_days, max_days, within_7, within_28.
    Receipts are first counted per delay, so the exact median sorts a few
    counts a week and not its receipts.
    """
    counts = _receipts(tables_of(spark, source)).groupBy("week_start", "delay").agg(F.count("*").alias("n"))
    usable = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    week = Window.partitionBy("week_start")
    counts = counts.select("*", F.sum(usable).over(week).alias("total"), F.sum(usable).over(week.orderBy("delay")).alias("so_far"))

    def place(number: Column) -> Column:
        """The delay of the receipt with this number."""
        return F.min(F.when(F.col("delay").isNotNull() & (F.col("so_far") >= number), F.col("delay")))

    middle = (place(F.floor((F.col("total") + 1) / 2)) + place(F.ceil((F.col("total") + 1) / 2))) / 2
    return counts.groupBy("week_start").agg(
        F.sum("n").alias("reports"),
        F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("unusable"),
        middle.cast("double").alias("median_days"),
        F.max("delay").cast("int").alias("max_days"),
        F.sum(F.when(F.col("delay") <= 7, F.col("n")).otherwise(0)).alias("within_7"),
        F.sum(F.when(F.col("delay") <= 28, F.col("n")).otherwise(0)).alias("within_28"),
    )


def report_nowcast(spark: SparkSession, source, as_of: str = "2022-05-01") -> DataFrame:
    """How many reports each week will have once late ones are in, from those received by ``as_of``, a Sunday.

    Older weeks show by which factor reports grow from one week after the
    report to the next; a young week's count is multiplied by the factors
    still ahead of it.  Output: week_start, received, estimate.
    """
    now = F.lit(as_of).cast("date")
    usable = _receipts(tables_of(spark, source)).where(F.col("delay").isNotNull() & (F.col("received") <= now))
    lag = (F.datediff(F.trunc("received", "week"), "week_start") / 7).cast("int")
    age = (F.datediff(F.trunc(now, "week"), "week_start") / 7).cast("int")
    cells = usable.groupBy("week_start", age.alias("age"), lag.alias("lag")).agg(F.count("*").alias("n"))
    # A cell is part of "up to k" from its lag on, for weeks older than k.
    part = cells.where("age > 0 and lag <= age").select("age", "lag", "n", F.explode(F.expr("sequence(greatest(lag - 1, 0), age - 1)")).alias("k"))
    sums = part.groupBy("k").agg(F.sum("n").alias("later"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("n")).otherwise(0)).alias("sooner"))
    growth = F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(F.lit(1.0))
    # One row with a factor for each week of age.
    factors = sums.agg(F.map_from_entries(F.collect_list(F.struct("k", growth))).alias("factors"))
    weeks = cells.groupBy("week_start", "age").agg(F.sum("n").alias("received")).crossJoin(factors)
    ahead = F.array_sort(F.filter(F.map_keys("factors"), lambda k: k >= F.col("age")))
    estimate = F.aggregate(ahead, F.col("received").cast("double"), lambda total, k: total * F.col("factors")[k])
    return weeks.select("week_start", "received", estimate.alias("estimate"))


def batch_reaction_signals(spark: SparkSession, source, days: int = 21) -> DataFrame:
    """Batches followed by more critical reports than their product leads one to expect.

    A dose reacted when its person reported a critical symptom up to ``days``
    days after it.  ``p_value`` is the exact binomial chance of at least as many
    reacted doses at the product's own rate, through the incomplete beta
    function, which is stable for large batches; ``flagged`` judges it at 0.05
    divided by the number of batches.
    """
    t = tables_of(spark, source)
    doses = batched_doses(t).where(F.col("patientssno").isNotNull())
    critical = t.symptoms.where(F.col("criticality") == 1).select(F.col("name").alias("symptom"))
    reports = t.diagnosis.join(critical, "symptom", "left_semi").groupBy(F.col("patient").alias("patientssno")).agg(
        F.collect_set(repair_date("reportdate")).alias("dates")
    )
    reacted = F.exists("dates", lambda day: F.datediff(day, "vaccinationdate").between(0, days))
    batches = doses.join(reports, "patientssno", "left").groupBy("batchid", "vaccineid").agg(
        F.count("*").alias("doses"), F.count_if(F.coalesce(reacted, F.lit(False))).alias("reacted")
    )
    # One row per product; their sum is the number of batches.
    products = batches.groupBy("vaccineid").agg((F.sum("reacted") / F.sum("doses")).alias("rate"), F.count("*").alias("n"))
    products = products.select(
        F.col("vaccineid").alias("product"), "rate", F.sum("n").over(Window.partitionBy()).alias("batches"),
        F.col("vaccineid").isNotNull().alias("known"),
    )
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), F.col("rate"),
        F.col("reacted").cast("double"), (F.col("doses") - F.col("reacted") + 1).cast("double"),
    ).cast("double")
    p_value = F.when((F.col("reacted") == 0) | (F.col("rate") >= 1), F.lit(1.0)).otherwise(beta)
    # Batches without a product are dropped after the join, so that both uses of the batches read one shuffle.
    found = batches.join(products, F.col("vaccineid").eqNullSafe(F.col("product"))).where("known").select("*", p_value.alias("p_value"))
    return found.select(
        "batchid", "vaccineid", "doses", "reacted", (F.col("doses") * F.col("rate")).alias("expected"), "p_value",
        (F.col("p_value") < 0.05 / F.col("batches")).alias("flagged"),
    )


def product_scorecard(t: Tables) -> DataFrame:
    """Per product: stock, doses, people, and people with any or a critical report on or after such a dose."""
    stock = t.vaccinebatch.groupBy("vaccineid").agg(F.sum("numvaccines").alias("stock"))
    given = dose_facts_frame(t).groupBy("vaccineid", "patientssno").agg(F.count("*").alias("doses"), F.min("vaccinationdate").alias("first"))
    critical = t.symptoms.where(F.col("criticality") == 1).select(F.col("name").alias("symptom"), F.lit(True).alias("critical"))
    day = repair_date("reportdate")
    # A report follows some dose exactly when the last report follows the first dose.
    last = t.diagnosis.join(critical, "symptom", "left").groupBy(F.col("patient").alias("patientssno")).agg(
        F.max(day).alias("last"), F.max(F.when(F.col("critical"), day)).alias("last_critical")
    )
    people = given.join(last, "patientssno", "left").groupBy("vaccineid").agg(
        F.sum("doses").alias("doses"), F.count("patientssno").alias("people"),
        F.count_if(F.col("last") >= F.col("first")).alias("reporters"),
        F.count_if(F.col("last_critical") >= F.col("first")).alias("critical_reporters"),
    )
    found = t.vaccinetype.select(F.col("id").alias("vaccineid")).join(stock, "vaccineid", "left").join(people, "vaccineid", "left")
    counts = ["stock", "doses", "people", "reporters", "critical_reporters"]
    return found.select("vaccineid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def load_and_store(spark: SparkSession, source, root: str, with_facts: bool = False) -> Tables:
    """Load the raw tables and store dose histories and symptom reports of what was published.

    The result serves the published tables and the two stored ones to every
    analysis, and no raw table.  ``with_facts`` stores the dose facts too, for
    callers with several analyses that would each join doses to sessions.
    """
    clean = published_tables(spark, load_run(spark, source, root))
    if with_facts:
        facts = write_version(dose_facts_frame(clean, with_batch_flag=True), f"{root}/derived/{STORED_DOSE_FACTS}")
        clean = clean.with_frame(STORED_DOSE_FACTS, facts)
    history = patient_dose_history(spark, clean, target=f"{root}/derived/{STORED_HISTORY}")
    symptoms = patient_symptoms(spark, clean, target=f"{root}/derived/{STORED_SYMPTOMS}")
    return clean.with_frame(STORED_HISTORY, history).with_frame(STORED_SYMPTOMS, symptoms)


def stored_result_analyses(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load once, then run five symptom analyses on published tables and stored results.

    Output: analysis, group_name, item, value: the gender's symptom and its
    count, the product's symptom and its frequency, the product's people, the
    product's number of reports and its patients, and two products with the
    p-value of their difference.
    """
    clean = load_and_store(spark, source, target or scratch_path(spark, "vaccine_tables"))
    middle = ((F.col("bin_lo") + F.col("bin_hi")) / 2).cast("int")
    parts = [
        (top_symptoms_by_gender, "gender", F.col("symptom"), "count"),
        (symptom_frequency, "id", F.col("symptom"), "frequency"),
        (single_dose_cohort_sizes, "vaccinetype1", F.lit("people"), "count"),
        (symptom_count_histogram, "vaccinetype1", middle, "patients"),
        (symptom_rate_tests, "group_a", F.col("group_b"), "p_value"),
    ]
    found = [
        analysis(spark, clean).select(
            F.lit(analysis.__name__).alias("analysis"), F.col(group).alias("group_name"), item.cast("string").alias("item"),
            F.col(value).cast("double").alias("value"),
        )
        for analysis, group, item, value in parts
    ]
    return reduce(DataFrame.unionByName, found)


def programme_report(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the raw tables once, store the analyses of what was published, and give a scorecard per product.

    After the load no raw table is read.  The dose facts, dose histories, symptom reports,
    course completion, stock, coverage and symptom frequency are stored as
    versioned tables below ``target``/derived.
    """
    root = target or scratch_path(spark, "vaccine_tables")
    clean = load_and_store(spark, source, root, with_facts=True)
    for analysis in (course_completion, stock_by_station_type, coverage_by_age, symptom_frequency):
        write_version(analysis(spark, clean), f"{root}/derived/{analysis.__name__}")
    return product_scorecard(clean)


def signals_of(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Risk ratio of every symptom for single-dose people of a product against those of all others."""
    members = history.where("date1 is not null and vaccinetype1 is not null and date2 is null").select("ssno", "vaccinetype1", "date1")
    sizes = members.groupBy("vaccinetype1").agg(F.count("*").alias("people"))
    said = reports.select("ssno", "symptom", "diagnosisdate").join(members, "ssno").where(F.col("diagnosisdate") >= F.col("date1"))
    counts = said.select("ssno", "symptom", "vaccinetype1").distinct().groupBy("symptom", "vaccinetype1").agg(F.count("*").alias("reporters"))
    # One row with every product's size; products are few.
    products = sizes.agg(F.collect_list(F.struct("vaccinetype1", "people")).alias("products"), F.sum("people").alias("everyone"))
    symptoms = counts.groupBy("symptom").agg(F.sum("reporters").alias("all")).crossJoin(products)
    grid = symptoms.select("symptom", "all", "everyone", F.inline("products"))
    full = grid.join(counts, ["symptom", "vaccinetype1"], "left").withColumn("reporters", F.coalesce("reporters", F.lit(0)))
    full = full.select(
        "vaccinetype1", "symptom", "people", F.col("reporters").cast("long"), (F.col("everyone") - F.col("people")).alias("other_people"),
        (F.col("all") - F.col("reporters")).cast("long").alias("other_reporters"),
    )
    both = (F.col("reporters") > 0) & (F.col("other_reporters") > 0)
    ratio = F.when(both, F.expr("(reporters / people) / (other_reporters / other_people)"))
    spread = F.when(both, F.expr("sqrt(1 / reporters - 1 / people + 1 / other_reporters - 1 / other_people)"))
    return full.select("*", ratio.alias("risk_ratio"), (ratio * F.exp(-1.96 * spread)).alias("low"), (ratio * F.exp(1.96 * spread)).alias("high"))


def symptom_signals(spark: SparkSession, source) -> DataFrame:
    """Symptoms that single-dose people report more often after one product than after the others.

    Dose histories and symptom reports are stored first; the study reads
    nothing but these two stored tables.
    """
    return signals_of(patient_dose_history(spark, source), patient_symptoms(spark, source))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The receipts' report dates are repaired by the rules of the symptom reports.
_RECEIPTS_CTE = REPAIRED_REPORTS_CTE.replace("SELECT patient, symptom,", "SELECT patient, symptom, receiveddate,").replace(
    "FROM diagnosis", "FROM reportreceipts"
) + """,
receipts AS (
  SELECT CAST(date_trunc('week', reportdate) AS DATE) AS week_start, receiveddate,
         CASE WHEN receiveddate >= reportdate THEN CAST(receiveddate - reportdate AS INTEGER) END AS delay
  FROM repaired WHERE reportdate IS NOT NULL
)"""

REPORTING_DELAY_SQL = f"""
WITH {_RECEIPTS_CTE}
SELECT week_start, count(*) AS reports, count(*) - count(delay) AS unusable, CAST(median(delay) AS DOUBLE) AS median_days,
       max(delay) AS max_days, count(*) FILTER (delay <= 7) AS within_7, count(*) FILTER (delay <= 28) AS within_28
FROM receipts GROUP BY week_start
"""

REPORT_NOWCAST_SQL = f"""
WITH {_RECEIPTS_CTE},
u AS (
  SELECT week_start, date_diff('week', week_start, receiveddate) AS lag, date_diff('week', week_start, DATE '2022-05-01') AS age
  FROM receipts WHERE delay IS NOT NULL AND receiveddate <= DATE '2022-05-01'
),
ks AS (SELECT unnest(range((SELECT max(age) FROM u))) AS k),
g AS (
  SELECT k, CASE WHEN count(*) FILTER (lag <= k) > 0 THEN count(*) FILTER (lag <= k + 1) / count(*) FILTER (lag <= k) ELSE 1 END AS f
  FROM ks JOIN u ON u.age >= k + 1 GROUP BY k
)
SELECT week_start, count(*) AS received, count(*) * coalesce((SELECT product(f) FROM g WHERE g.k >= w.age), 1) AS estimate
FROM u w GROUP BY week_start, age
"""

SYMPTOM_SIGNALS_SQL = f"""
WITH {DOSE_FACTS_CTE},
m AS (
  SELECT patientssno AS ssno, any_value(vaccineid) AS product, min(vaccinationdate) AS day FROM dose_facts
  WHERE patientssno IN (SELECT ssno FROM patients) GROUP BY ALL HAVING count(*) = 1 AND any_value(vaccineid) IS NOT NULL
),
{REPAIRED_REPORTS_CTE},
said AS (SELECT DISTINCT m.ssno, m.product, r.symptom FROM m JOIN repaired r ON r.patient = m.ssno AND r.reportdate >= m.day),
c AS (
  SELECT p.product AS vaccinetype1, s.symptom, p.n AS people, (SELECT count(*) FROM m) - p.n AS other_people,
         (SELECT count(*) FROM said x WHERE x.symptom = s.symptom AND x.product = p.product) AS reporters,
         (SELECT count(*) FROM said x WHERE x.symptom = s.symptom AND x.product <> p.product) AS other_reporters
  FROM (SELECT product, count(*) AS n FROM m GROUP BY product) p, (SELECT DISTINCT symptom FROM said) s
),
r AS (
  SELECT *, CASE WHEN reporters > 0 AND other_reporters > 0 THEN (reporters / people) / (other_reporters / other_people) END AS risk_ratio,
         CASE WHEN reporters > 0 AND other_reporters > 0
              THEN 1.96 * sqrt(1 / reporters - 1 / people + 1 / other_reporters - 1 / other_people) END AS s
  FROM c
)
SELECT vaccinetype1, symptom, people, reporters, other_people, other_reporters, risk_ratio,
       risk_ratio * exp(-s) AS low, risk_ratio * exp(s) AS high
FROM r
"""
