"""Stock over time: where every batch was, and how many of its doses were left, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.plans.facts import DOSE_FACTS_CTE, dose_facts_frame
from vaxtrail.sources.tables import Tables, tables_of

# Before all transports and sessions.
BEGINNING = "0001-01-01"


def _places(t: Tables) -> DataFrame:
    """Per batch, the days on which its place changes, and the new place (null while in transit)."""
    departure = "departuredate"
    # Of several legs on one day, the last one tells where the batch is.
    legs = t.transportationlog.groupBy("batchid", departure).agg(
        F.max(F.struct("arrivaldate", "arrivaldestination")).alias("leg")
    )
    following = F.lead(departure).over(Window.partitionBy("batchid").orderBy(departure))
    legs = legs.select("batchid", departure, "leg.*", following.alias("next"))
    at_once = F.col("arrivaldate") <= F.col(departure)
    leaves = legs.select("batchid", F.col(departure).alias("day"), F.when(at_once, F.col("arrivaldestination")).alias("place"))
    in_time = F.col("next").isNull() | (F.col("arrivaldate") < F.col("next"))
    arrives = legs.where(~at_once & in_time).select("batchid", F.col("arrivaldate").alias("day"), F.col("arrivaldestination").alias("place"))
    first = t.transportationlog.groupBy("batchid").agg(
        F.min(F.struct(departure, "arrivaldate", "arrivaldestination", "departuredestination"))["departuredestination"].alias("origin")
    )
    starts = t.vaccinebatch.join(first, "batchid", "left").select(
        "batchid", F.lit(BEGINNING).cast("date").alias("day"), F.coalesce("origin", "location").alias("place")
    )
    return starts.union(leaves).union(arrives)


def daily_stock_on_hand(spark: SparkSession, source, start: str = "2021-01-04", end: str = "2022-07-02") -> DataFrame:
    """Doses on hand per day, site and product, replayed from transports, use and expiry.

    A batch counts from its production to its expiry at the place where its
    transports have left it, and nowhere while in transit.  Its doses are used
    up wherever they were given.  Each batch gives a few spans of days with
    one place and one number of doses; only their first and last days are
    added up per site and product, so the work follows the changes, not
    batches times days.  Output: date, location, vaccineid, batches, doses;
    only days on which a batch has doses left.
    """
    t = tables_of(spark, source)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    used = dose_facts_frame(t).where(F.col("batchid").isNotNull()).groupBy("batchid", F.col("vaccinationdate").alias("day")).agg(F.count("*").alias("used"))
    places = _places(t).select("batchid", "day", F.struct("place").alias("moved"), F.lit(0).cast("long").alias("used"))
    changes = places.unionByName(used.withColumn("moved", F.lit(None).cast("struct<place:string>")))
    changes = changes.groupBy("batchid", "day").agg(F.max("moved").alias("moved"), F.sum("used").alias("used"))
    by_day = Window.partitionBy("batchid").orderBy("day")
    spans = changes.select(
        "batchid", "day", F.lead("day").over(by_day).alias("next"),
        F.last("moved", ignorenulls=True).over(by_day)["place"].alias("place"), F.sum("used").over(by_day).alias("used"),
    )
    batches = t.vaccinebatch.select("batchid", "vaccineid", "numvaccines", "dateproduced", "expirationdate")
    spans = spans.join(batches, "batchid").select(
        F.col("place").alias("location"), "vaccineid", (F.col("numvaccines") - F.col("used")).alias("left"),
        F.greatest("day", "dateproduced", first).alias("from"),
        F.least(F.date_sub("next", 1), "expirationdate", last).alias("to"),
    )
    spans = spans.where("location IS NOT NULL AND `left` > 0 AND `from` <= `to`")
    opened = spans.select("location", "vaccineid", F.col("from").alias("date"), F.lit(1).alias("batches"), F.col("left").alias("doses"))
    closed = spans.select("location", "vaccineid", F.date_add("to", 1), F.lit(-1), -F.col("left"))
    steps = opened.union(closed).groupBy("location", "vaccineid", "date").agg(F.sum("batches").alias("batches"), F.sum("doses").alias("doses"))
    # One row per site, product and day with a change, so no group outgrows the calendar.
    so_far = Window.partitionBy("location", "vaccineid").orderBy("date")
    levels = steps.select(
        "location", "vaccineid", "date", F.lead("date").over(so_far).alias("next"),
        F.sum("batches").over(so_far).alias("batches"), F.sum("doses").over(so_far).cast("long").alias("doses"),
    )
    # The last change of a group closes its last span, so nothing is left after it.
    days = F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date")
    return levels.where("batches > 0").select(days, "location", "vaccineid", "batches", "doses")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_STOCK_ON_HAND_SQL = f"""
WITH {DOSE_FACTS_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2021-01-04', DATE '2022-07-02', INTERVAL 1 DAY)) AS DATE) AS date),
legs AS (
  SELECT *, row_number() OVER (PARTITION BY batchid ORDER BY departuredate, arrivaldate, arrivaldestination, departuredestination) AS n
  FROM (SELECT DISTINCT * FROM transportationlog)
),
used AS (SELECT batchid, vaccinationdate AS day, count(*) AS n FROM dose_facts GROUP BY ALL),
total AS (
  SELECT d.date, b.batchid, any_value(b.numvaccines) - coalesce(sum(u.n), 0) AS doses
  FROM days d JOIN vaccinebatch b ON d.date >= b.dateproduced AND (b.expirationdate IS NULL OR d.date <= b.expirationdate)
  LEFT JOIN used u ON u.batchid = b.batchid AND u.day <= d.date
  GROUP BY ALL
),
latest AS (
  SELECT t.date, t.batchid, max(l.n) AS n FROM total t JOIN legs l ON l.batchid = t.batchid AND l.departuredate <= t.date GROUP BY ALL
),
placed AS (
  SELECT t.date, b.vaccineid, t.doses,
    CASE WHEN x.n IS NOT NULL THEN CASE WHEN l.arrivaldate <= t.date THEN l.arrivaldestination END
         ELSE coalesce(o.departuredestination, b.location) END AS location
  FROM total t JOIN vaccinebatch b ON b.batchid = t.batchid
  LEFT JOIN latest x ON x.batchid = t.batchid AND x.date = t.date
  LEFT JOIN legs l ON l.batchid = t.batchid AND l.n = x.n
  LEFT JOIN legs o ON o.batchid = t.batchid AND o.n = 1
)
SELECT date, location, vaccineid, count(*) AS batches, CAST(sum(doses) AS BIGINT) AS doses
FROM placed WHERE doses > 0 AND location IS NOT NULL GROUP BY ALL
"""
