"""Predictive jobs: attendance forecasts per site and symptom-report risk per dose.

Both are built from Spark aggregates and Spark MLlib, so training and
scoring are distributed like the other analyses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.functions.dates import age_in_years, repair_date
from vaxtrail.functions.labels import age_group
from vaxtrail.plans.facts import batched_doses, distinct_doses
from vaxtrail.session import checkpoint_root
from vaxtrail.sources.tables import Tables, tables_of

FORECAST_START = "2022-06-05"
FORECAST_DAYS = 28
TRAIN_BEFORE = "2022-03-01"
SCORE_FROM = "2022-03-01"
SCORE_TO = "2022-06-10"
REPORT_WINDOW_DAYS = 21
REGULARISATION = 0.01


# ---------------------------------------------------------------- attendance forecast


def _daily_grid(locations: DataFrame, counts: DataFrame, lo: Column, days: int) -> DataFrame:
    """Every (location, day) in ``[lo, lo + days)`` with its dose count, 0 if none.

    Days are generated per location with ``sequence``, not by joining two
    tables without a key.
    """
    grid = locations.select(
        "location", F.explode(F.sequence(lo, F.date_add(lo, days - 1))).alias("date")
    )
    return grid.join(counts, ["location", "date"], "left").select(
        "location", "date", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n")
    )


HISTORY_WEEKS = 16


def _weekday_profiles(history: DataFrame, t0: Column) -> DataFrame:
    """Per (location, weekday): candidate forecasts from the weeks before ``t0``.

    Means and medians of the same weekday over the last 16, 8 and 4 weeks,
    and last week's value.
    """
    weeks_back = F.floor(F.datediff(t0, F.col("date")) / 7)
    recent = history.filter((F.col("date") < t0) & (weeks_back < HISTORY_WEEKS)).withColumn("__wb", weeks_back)

    def within(weeks: int):
        return F.when(F.col("__wb") < weeks, F.col("n"))

    return recent.groupBy("location", F.dayofweek("date").alias("dow")).agg(
        F.avg("n").alias("mean16"),
        F.percentile("n", 0.5).alias("median16"),
        F.avg(within(8)).alias("mean8"),
        F.percentile(within(8), 0.5).alias("median8"),
        F.avg(within(4)).alias("mean4"),
        F.percentile(within(4), 0.5).alias("median4"),
        F.max(F.when(F.col("__wb") == 0, F.col("n"))).alias("last1"),
    )


def _long_run_means(counts: DataFrame, locations: DataFrame, t0: Column) -> DataFrame:
    """Per (location, weekday): mean doses a week from the site's first session until ``t0``.

    Days without doses need no row: the number of weeks is known from the dates.
    """
    weeks = F.greatest(F.ceil(F.datediff(t0, F.col("first_session")) / 7), F.lit(1))
    totals = counts.filter(F.col("date") < t0).groupBy("location", F.dayofweek("date").alias("dow")).agg(F.sum("n").alias("total"))
    return totals.join(locations, "location").select("location", "dow", (F.col("total") / weeks).alias("mean_all"))


# Candidate profiles; on equal back-test error the earlier one wins.
CANDIDATES = ["mean8", "mean16", "median8", "median16", "mean4", "median4", "last1", "mean_all"]


def _profiles(history: DataFrame, counts: DataFrame, locations: DataFrame, t0: Column) -> DataFrame:
    """Every candidate forecast per (location, weekday) from what is known before ``t0``."""
    return _weekday_profiles(history, t0).join(_long_run_means(counts, locations, t0), ["location", "dow"], "left")


def attendance_forecast(
    spark: SparkSession, source, start: str = FORECAST_START, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily distinct dose records per site for ``days`` days from ``start``.

    Only records dated before ``start`` are used.  Several weekday profiles
    (mean and median of the same weekday over the last 16, 8 or 4 weeks,
    last week's value, and the mean over all weeks) are back-tested on the ``days`` days before
    ``start``, each fitted on the weeks before that window; the profile with
    the smallest total absolute error then forecasts the horizon from the
    weeks just before ``start``.  Sites are those with a session before
    ``start``.  Every step is a grouped aggregate over (site, day) counts.
    """
    t = tables_of(spark, source)
    t_start = F.lit(start).cast("date")
    back_start = F.date_sub(t_start, days)
    history_lo = F.date_sub(back_start, HISTORY_WEEKS * 7)
    locations = (
        t.vaccinations.filter(F.col("vaccinationdate") < t_start)
        .groupBy("location")
        .agg(F.min("vaccinationdate").alias("first_session"))
    )
    counts = (
        distinct_doses(t)
        .filter(F.col("vaccinationdate") < t_start)
        .groupBy("location", F.col("vaccinationdate").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    history = _daily_grid(locations, counts, history_lo, HISTORY_WEEKS * 7 + days)

    # Back-test every candidate on the window just before the horizon.
    back_profiles = _profiles(history, counts, locations, back_start)
    actual = history.filter(F.col("date") >= back_start).withColumn("dow", F.dayofweek("date"))
    scored = actual.join(back_profiles, ["location", "dow"], "left")
    errors = scored.agg(
        *[F.sum(F.abs(F.coalesce(F.col(c), F.lit(0.0)) - F.col("n"))).alias(c) for c in CANDIDATES]
    )
    ranked = errors.unpivot([], CANDIDATES, "candidate", "sae")
    order = {c: i for i, c in enumerate(CANDIDATES)}
    prio = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    # One row per candidate profile: a window without partitions is fine here.
    best = ranked.withColumn(
        "__r", F.row_number().over(Window.orderBy(F.col("sae"), prio[F.col("candidate")]))
    ).filter(F.col("__r") == 1).select("candidate")

    # Forecast the horizon with the chosen profile fitted on the latest weeks.
    profiles = _profiles(history, counts, locations, t_start).unpivot(["location", "dow"], CANDIDATES, "candidate", "value")
    chosen = profiles.join(F.broadcast(best), "candidate")
    horizon = locations.select(
        "location", F.explode(F.sequence(t_start, F.date_add(t_start, days - 1))).alias("date")
    ).withColumn("dow", F.dayofweek("date"))
    out = horizon.join(chosen, ["location", "dow"], "left")
    return out.select(
        "location", "date", F.greatest(F.coalesce(F.col("value"), F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast")
    )


# ---------------------------------------------------------------- symptom-report classifier


def report_examples(t: Tables, window_days: int = REPORT_WINDOW_DAYS, history: bool = False) -> DataFrame:
    """One example per distinct dose with a session, a known batch and a known patient.

    Label 1 when the person has a report dated 0 to ``window_days`` days after
    the dose.  Features: product, age band at the dose and gender; with
    ``history`` also the number of the person's earlier doses
    and whether they reported before the dose.
    """
    doses = batched_doses(t)
    people = t.patients.select(F.col("ssno").alias("patientssno"), "dateofbirth", "gender")
    known = doses.join(people, "patientssno")
    reports = t.diagnosis.select(F.col("patient").alias("patientssno"), repair_date("reportdate").alias("reportdate")).filter(
        F.col("reportdate").isNotNull()
    )
    # A person's report days meet all their doses at once; there are no more of them than days.
    days = reports.groupBy("patientssno").agg(F.collect_set("reportdate").alias("__days"))
    followed = F.exists("__days", lambda day: F.datediff(day, "vaccinationdate").between(0, window_days))
    examples = (
        known.join(days, "patientssno", "left")
        .withColumn("label", F.when(followed, F.lit(1.0)).otherwise(F.lit(0.0)))
        .withColumn(
            "age_band",
            F.coalesce(age_group(age_in_years(F.col("dateofbirth"), F.col("vaccinationdate"))), F.lit("unknown")),
        )
        .withColumn("gender_code", F.coalesce(F.col("gender"), F.lit("unknown")))
        .withColumn("product", F.coalesce(F.col("vaccineid"), F.lit("unknown")))
    )
    cols = ["patientssno", "vaccinationdate", "location", "label", "age_band", "gender_code", "product"]
    if not history:
        return examples.select(*cols)
    earlier = Window.partitionBy("patientssno").orderBy("vaccinationdate", "location").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        examples.withColumn("prior_doses", F.count(F.lit(1)).over(earlier).cast("double"))
        .join(_prior_report_flags(known, reports), ["patientssno", "vaccinationdate", "location"], "left")
        .withColumn("prior_report", F.coalesce(F.col("prior_report"), F.lit("no")))
        .select(*cols, "prior_doses", "prior_report")
    )


def _prior_report_flags(doses: DataFrame, reports: DataFrame) -> DataFrame:
    """Whether the person had a report dated before the dose (an as-of test per person).

    Written as the person's earliest report date compared with the dose
    date, so it is a grouped minimum and a join, not a pairwise expansion.
    """
    first = reports.groupBy("patientssno").agg(F.min("reportdate").alias("__first_report"))
    return (
        doses.select("patientssno", "vaccinationdate", "location")
        .join(first, "patientssno")
        .filter(F.col("__first_report") < F.col("vaccinationdate"))
        .select("patientssno", "vaccinationdate", "location", F.lit("yes").alias("prior_report"))
    )


# Features of the default model.  The history features (prior_doses,
# prior_report) sharpen the ranking but their distribution drifts over the
# programme while the report rate does not, which biases the mean
# probability on later doses; they are available on request.
CATEGORICAL = ["age_band", "gender_code", "product"]
HISTORY_FEATURES = ["prior_doses", "prior_report"]
# Features used as numbers; the others are categories.
NUMBERS = ["prior_doses"]


def symptom_report_classifier(
    spark: SparkSession,
    source,
    train_before: str = TRAIN_BEFORE,
    score_from: str = SCORE_FROM,
    score_to: str = SCORE_TO,
    features: list[str] | None = None,
) -> DataFrame:
    """Probability that a dose is followed by a symptom report within 21 days.

    A logistic regression (Spark MLlib) on one-hot features is trained on
    doses dated before ``train_before``, counted by features and label, and scores doses dated from
    ``score_from`` to ``score_to``; the number of earlier doses, if asked for,
    enters as it is.  Output per scored dose: patientssno,
    vaccinationdate, location, probability.
    """
    t = tables_of(spark, source)
    features = features or CATEGORICAL
    cats, numbers = [c for c in features if c not in NUMBERS], [c for c in features if c in NUMBERS]
    examples = report_examples(t, history=any(c in HISTORY_FEATURES for c in features))
    train = examples.filter(F.col("vaccinationdate") < F.lit(train_before).cast("date"))
    # Doses with equal features and label count as one weighted row, so each pass of the training is short.
    checkpoint_root(spark)
    train = train.groupBy(*features, "label").agg(F.count("*").cast("double").alias("rows")).checkpoint()
    total, squares = train.agg(F.sum("rows"), F.sum(F.col("rows") * F.col("rows"))).first()
    # MLlib divides a feature's variance by another number when rows have weights, and the penalty
    # depends on the variance; this factor gives the penalty that single rows have.
    penalty = REGULARISATION * (total - squares / total) / max(total - 1, 1)
    score = examples.filter(
        F.col("vaccinationdate").between(F.lit(score_from).cast("date"), F.lit(score_to).cast("date"))
    )
    stages = [
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + numbers, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="rows", regParam=penalty, maxIter=100),
    ]
    if cats:
        stages = [
            StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"),
        ] + stages
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select(
        "patientssno",
        "vaccinationdate",
        "location",
        vector_to_array("probability").getItem(1).cast("double").alias("probability"),
    )
