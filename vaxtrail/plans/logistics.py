"""Staffing and logistics: rosters, batch movements, stock and session usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.functions.dates import week_start, weekday_name
from vaxtrail.functions.labels import flag_to_boolean
from vaxtrail.operators.relational import latest_per_key
from vaxtrail.operators.stats import mean_plus_stddev
from vaxtrail.operators.topk import top_k
from vaxtrail.operators.windows import running_sum
from vaxtrail.plans.facts import DOSE_FACTS_CTE, batched_doses, distinct_doses
from vaxtrail.sources.tables import Tables, tables_of

DEFAULT_DAY = "2021-05-10"
DEFAULT_AS_OF = "2021-06-01"
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


# ---------------------------------------------------------------- staffing


def staff_on_duty(spark: SparkSession, source, d: str = DEFAULT_DAY) -> DataFrame:
    """Staff rostered on ``d``'s weekday at sites holding a vaccination session on ``d``.

    One row per matching shift row (repeated shifts repeat); workers unknown
    to staffmembers drop out.  The weekday is derived from the date.
    """
    t = tables_of(spark, source)
    day = F.lit(d).cast("date")
    shifts = t.shifts.filter(F.col("weekday") == weekday_name(day))
    sessions = t.vaccinations.filter(F.col("vaccinationdate") == day).select(F.col("location").alias("station"))
    on_site = shifts.join(sessions, "station", "left_semi")
    staff = t.staffmembers
    joined = on_site.join(staff, on_site["worker"] == staff["ssno"], "inner")
    return joined.select(
        "ssno", "name", "phone", "role", flag_to_boolean("vaccinationstatus").alias("vaccinationstatus")
    )


def staff_available(
    spark: SparkSession, source, role: str = "doctor", weekday: str = "Wednesday", area: str = "KIVILAHTI"
) -> DataFrame:
    """Staff of ``role`` with a ``weekday`` shift at a site whose address contains ``area``.

    One row per matching shift row; the address match is a case-sensitive
    substring test.
    """
    t = tables_of(spark, source)
    sites = t.vaccinationstations.filter(F.col("address").contains(area)).select(F.col("name").alias("station"))
    shifts = t.shifts.filter(F.col("weekday") == weekday).join(sites, "station", "left_semi")
    staff = t.staffmembers.filter(F.col("role") == role)
    return shifts.join(staff, shifts["worker"] == staff["ssno"], "inner").select("ssno", "name")


def duty_roster_by_date(spark: SparkSession, source) -> DataFrame:
    """For every session, the staff rostered that weekday at the session's site.

    The staff-on-duty question answered for all dates in one job: sessions
    are joined to shifts on (site, weekday name of the date).
    """
    t = tables_of(spark, source)
    sessions = t.vaccinations.select(
        "vaccinationdate", "location", weekday_name(F.col("vaccinationdate")).alias("weekday")
    ).distinct()
    shifts = t.shifts.select(F.col("station").alias("location"), "weekday", F.col("worker").alias("ssno")).distinct()
    staff = t.staffmembers.select("ssno", "role")
    return (
        sessions.join(shifts, ["location", "weekday"])
        .join(staff, "ssno")
        .select("vaccinationdate", "location", "ssno", "role")
        .distinct()
    )


def staff_exposure_by_day(spark: SparkSession, source) -> DataFrame:
    """Per staff member and session date, the distinct people dosed where they were rostered.

    A worker counts as present at a session when rostered at its site on its
    weekday (as in ``duty_roster_by_date``); exposure is the number of
    distinct known-or-unknown people (non-null ssno) dosed at those sessions
    that day.  Output: ssno, vaccinationdate, sessions, patients.

    Workers are joined to head counts of sessions, not to people.  Only the
    few people dosed at several sites on one day are looked up by name, to
    count them once for a worker rostered at more than one of these sites.
    """
    t = tables_of(spark, source)
    session, day = ["vaccinationdate", "location"], ["ssno", "vaccinationdate"]
    roster = duty_roster_by_date(spark, t).select("ssno", *session).distinct()
    doses = distinct_doses(t).filter(F.col("patientssno").isNotNull())
    heads = doses.groupBy(*session).agg(F.count(F.lit(1)).alias("people"))
    exposed = roster.join(heads, session, "left").groupBy(*day).agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("people"), F.lit(0)).alias("people")
    )
    movers = (
        doses.groupBy("patientssno", "vaccinationdate")
        .agg(F.collect_set("location").alias("sites"))
        .filter(F.size("sites") > 1)
        .select("patientssno", "vaccinationdate", F.explode("sites").alias("location"))
    )
    again = (
        roster.join(movers, session)
        .groupBy(*day, "patientssno")
        .agg((F.count(F.lit(1)) - 1).alias("again"))
        .groupBy(*day)
        .agg(F.sum("again").alias("again"))
    )
    return exposed.join(again, day, "left").select(
        *day, "sessions", (F.col("people") - F.coalesce("again", F.lit(0))).alias("patients")
    )


def staff_shift_matrix(spark: SparkSession, source) -> DataFrame:
    """Distinct workers rostered at each station on each weekday (0 if none)."""
    shifts = tables_of(spark, source).shifts
    wide = shifts.groupBy("station").pivot("weekday", WEEKDAYS).agg(F.count_distinct("worker"))
    return wide.fillna(0, subset=WEEKDAYS).select("station", *[F.col(w).cast("long") for w in WEEKDAYS])


def unvaccinated_staff_by_station(spark: SparkSession, source) -> DataFrame:
    """Per station: rostered known workers, those recorded unvaccinated, and those of unknown status."""
    t = tables_of(spark, source)
    rostered = t.shifts.select("station", F.col("worker").alias("ssno")).distinct()
    staff = t.staffmembers.select("ssno", "vaccinationstatus")
    flag = F.col("vaccinationstatus")
    known = rostered.join(staff, "ssno", "inner")
    per_station = known.groupBy("station").agg(
        F.count_distinct("ssno").alias("workers"),
        F.count_distinct(F.when(flag == 0, F.col("ssno"))).alias("unvaccinated"),
        F.count_distinct(F.when(flag.isNull() | ~flag.isin(0, 1), F.col("ssno"))).alias("unknown_status"),
    )
    stations = t.shifts.select("station").distinct()
    out = stations.join(per_station, "station", "left")
    return out.select(
        "station", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("workers", "unvaccinated", "unknown_status")]
    )


def session_staffing(spark: SparkSession, source) -> DataFrame:
    """For every session, the doctors and nurses rostered at its site on its weekday.

    Sessions without a rostered doctor (``doctors = 0``) are staffing gaps.
    Counts are distinct known workers; a session with nobody rostered gets
    zeros.  Output: vaccinationdate, location, doctors, nurses.
    """
    t = tables_of(spark, source)
    sessions = t.vaccinations.select(
        "vaccinationdate", "location", weekday_name(F.col("vaccinationdate")).alias("weekday")
    ).distinct()
    shifts = t.shifts.select(F.col("station").alias("location"), "weekday", F.col("worker").alias("ssno")).distinct()
    roles = t.staffmembers.select("ssno", "role")
    # Roster per (site, weekday) first: far fewer rows than sessions x shifts.
    roster = (
        shifts.join(roles, "ssno")
        .groupBy("location", "weekday")
        .agg(
            F.count_distinct(F.when(F.col("role") == "doctor", F.col("ssno"))).alias("doctors"),
            F.count_distinct(F.when(F.col("role") == "nurse", F.col("ssno"))).alias("nurses"),
        )
    )
    out = sessions.join(roster, ["location", "weekday"], "left")
    return out.select(
        "vaccinationdate",
        "location",
        F.coalesce(F.col("doctors"), F.lit(0)).cast("long").alias("doctors"),
        F.coalesce(F.col("nurses"), F.lit(0)).cast("long").alias("nurses"),
    )


def batch_remaining_doses(spark: SparkSession, source) -> DataFrame:
    """Per batch: its size, the doses given at sessions that used it, and what remains.

    Doses are distinct dose records at a session whose batch is this one; a
    dose whose patient is unknown is used up as well.  ``remaining`` may be
    negative when a batch was over-used.
    Output: batchid, location, numvaccines, used, remaining, expirationdate.
    """
    t = tables_of(spark, source)
    given = distinct_doses(t).groupBy("vaccinationdate", "location").agg(F.count(F.lit(1)).alias("n"))
    used = (
        t.vaccinations.select("vaccinationdate", "location", "batchid")
        .join(given, ["vaccinationdate", "location"])
        .groupBy("batchid")
        .agg(F.sum("n").alias("used"))
    )
    batches = t.vaccinebatch.select("batchid", "location", "numvaccines", "expirationdate")
    out = batches.join(used, "batchid", "left")
    used_col = F.coalesce(F.col("used"), F.lit(0)).cast("long")
    return out.select(
        "batchid",
        "location",
        F.col("numvaccines").cast("int"),
        used_col.alias("used"),
        (F.col("numvaccines") - used_col).cast("long").alias("remaining"),
        "expirationdate",
    )


def expired_unused_doses(spark: SparkSession, source, as_of: str = "2022-07-02") -> DataFrame:
    """Doses left unused in batches that expired before ``as_of``, per site and month of expiry.

    Remaining doses are as in ``batch_remaining_doses`` (size less doses
    given at sessions that used the batch); only batches with doses left
    count.  Output: location, expiry_month (first day), batches, wasted.
    """
    remaining = batch_remaining_doses(spark, source)
    expired = remaining.filter((F.col("expirationdate") < F.lit(as_of).cast("date")) & (F.col("remaining") > 0))
    return expired.groupBy("location", F.trunc("expirationdate", "month").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("remaining").cast("long").alias("wasted")
    )


# ---------------------------------------------------------------- batch movements


def batch_locations_frame(t: Tables) -> DataFrame:
    latest = latest_per_key(t.transportationlog, ["batchid"], "arrivaldate")
    batches = t.vaccinebatch.select("batchid", "location")
    return latest.join(batches, "batchid", "inner").select(
        "batchid", "location", F.col("arrivaldestination").alias("lastlocation")
    )


def batch_locations(spark: SparkSession, source) -> DataFrame:
    """Each moved batch's recorded location beside its latest delivery destination.

    Every transport row on a batch's latest arrival date gives a row, so
    ties and repeats are kept; batches never moved give nothing.
    """
    return batch_locations_frame(tables_of(spark, source))


def misplaced_batches(spark: SparkSession, source) -> DataFrame:
    """Batches whose latest delivery site differs from their recorded location, with that site's phone."""
    t = tables_of(spark, source)
    rows = batch_locations_frame(t).filter(F.col("location") != F.col("lastlocation"))
    sites = t.vaccinationstations.select(F.col("name").alias("lastlocation"), "phone")
    return rows.join(sites, "lastlocation", "inner").select("batchid", "phone")


def transit_days_by_route(spark: SparkSession, source) -> DataFrame:
    """Delivery-time statistics per (departure, arrival) site pair; exact repeats count once."""
    legs = tables_of(spark, source).transportationlog.distinct()
    gap = F.datediff("arrivaldate", "departuredate")
    return legs.groupBy("departuredestination", "arrivaldestination").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(gap).cast("double").alias("mean_days"),
        F.max(gap).cast("int").alias("max_days"),
        F.count_if(gap < 0).cast("long").alias("negative_legs"),
    )


def cold_chain_risk(spark: SparkSession, source, max_days: int = 1, below_celsius: int = 0) -> DataFrame:
    """Transport legs of frozen products that took longer than ``max_days``.

    A product counts as frozen when its storage range ends below
    ``below_celsius`` (tempmax).  Exact repeated legs count once; legs of
    unknown batches or products are left out.  Output: batchid, vaccineid,
    departuredestination, arrivaldestination, departuredate, arrivaldate,
    transit_days.
    """
    t = tables_of(spark, source)
    frozen = t.vaccinetype.filter(F.col("tempmax") < below_celsius).select(F.col("id").alias("vaccineid"))
    batches = t.vaccinebatch.select("batchid", "vaccineid").join(frozen, "vaccineid", "left_semi")
    legs = t.transportationlog.distinct().join(batches, "batchid")
    days = F.datediff("arrivaldate", "departuredate")
    return legs.filter(days > max_days).select(
        "batchid",
        "vaccineid",
        "departuredestination",
        "arrivaldestination",
        "departuredate",
        "arrivaldate",
        days.cast("int").alias("transit_days"),
    )


def batch_movement_summary(spark: SparkSession, source) -> DataFrame:
    """Per batch: legs, first departure, last arrival, sites touched and whether it ends at its location."""
    t = tables_of(spark, source)
    legs = t.transportationlog.distinct()
    batches = t.vaccinebatch.select("batchid", "location")
    per_batch = legs.groupBy("batchid").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("departuredate").alias("first_departure"),
        F.max("arrivaldate").alias("last_arrival"),
    )
    sites = (
        legs.select("batchid", F.explode(F.array("departuredestination", "arrivaldestination")).alias("site"))
        .filter(F.col("site").isNotNull())
        .groupBy("batchid")
        .agg(F.count_distinct("site").alias("sites"))
    )
    final_legs = legs.join(per_batch.select("batchid", "last_arrival"), "batchid").filter(
        F.col("arrivaldate") == F.col("last_arrival")
    )
    ends = (
        final_legs.join(batches, "batchid")
        .groupBy("batchid")
        .agg(F.max((F.col("arrivaldestination") == F.col("location")).cast("int")).alias("__ends"))
    )
    out = batches.join(per_batch, "batchid", "left").join(sites, "batchid", "left").join(ends, "batchid", "left")
    legs_col = F.coalesce(F.col("legs"), F.lit(0))
    return out.select(
        "batchid",
        "location",
        legs_col.cast("long").alias("legs"),
        "first_departure",
        "last_arrival",
        F.coalesce(F.col("sites"), F.lit(0)).cast("long").alias("sites"),
        F.when(legs_col > 0, F.coalesce(F.col("__ends") == 1, F.lit(False))).alias("ends_at_location"),
    )


# ---------------------------------------------------------------- stock


def site_weekly_utilisation(spark: SparkSession, source) -> DataFrame:
    """Per site and week with doses: doses given against the stock usable that week.

    Doses are distinct dose records at the site (location as stored) in the
    week starting on Monday ``week_start``.  Stock is the sum of numvaccines
    of batches recorded at the site that were produced on or before
    ``week_start`` and expire on or after it (a null expiry does not count).
    ``utilisation`` = doses / stock, null without stock.  The batch side is
    joined on site and filtered by date per week, so the work per site is
    weeks x batches, not doses x batches.
    """
    t = tables_of(spark, source)
    weekly = (
        distinct_doses(t)
        .withColumn("week_start", week_start("vaccinationdate"))
        .groupBy("location", "week_start")
        .agg(F.count(F.lit(1)).alias("doses"))
    )
    batches = t.vaccinebatch.select("location", "numvaccines", "dateproduced", "expirationdate")
    usable = (
        weekly.select("location", "week_start")
        .join(batches, "location")
        .filter((F.col("dateproduced") <= F.col("week_start")) & (F.col("expirationdate") >= F.col("week_start")))
        .groupBy("location", "week_start")
        .agg(F.sum("numvaccines").alias("stock"))
    )
    out = weekly.join(usable, ["location", "week_start"], "left")
    return out.select(
        "location",
        "week_start",
        F.col("doses").cast("long"),
        F.col("stock").cast("long"),
        F.when(F.col("stock") > 0, F.col("doses") / F.col("stock")).cast("double").alias("utilisation"),
    )


def stock_by_station(spark: SparkSession, source) -> DataFrame:
    """Total doses in batches recorded at each site; null for a site without batches.

    Batches are summed per location before meeting the sites, so the join
    sees one row per location.
    """
    t = tables_of(spark, source)
    totals = t.vaccinebatch.groupBy(F.col("location").alias("name")).agg(F.sum("numvaccines").alias("totalnoofvaccines"))
    return t.vaccinationstations.select("name").join(totals, "name", "left").select(
        "name", F.col("totalnoofvaccines").cast("long")
    )


def stock_by_station_type(spark: SparkSession, source) -> DataFrame:
    """Total doses per site and product; a site without batches gives one row of nulls."""
    t = tables_of(spark, source)
    totals = t.vaccinebatch.groupBy(F.col("location").alias("name"), "vaccineid").agg(
        F.sum("numvaccines").alias("noofvaccines")
    )
    return t.vaccinationstations.select("name").join(totals, "name", "left").select(
        "name", "vaccineid", F.col("noofvaccines").cast("long")
    )


def unexpired_stock_by_station(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Doses per site in batches usable on ``as_of`` and in batches already expired then."""
    t = tables_of(spark, source)
    day = F.lit(as_of).cast("date")
    usable = (F.col("dateproduced") <= day) & (F.col("expirationdate") >= day)
    expired = F.col("expirationdate") < day
    totals = t.vaccinebatch.groupBy(F.col("location").alias("name")).agg(
        F.sum(F.when(usable, F.col("numvaccines"))).alias("stock"),
        F.sum(F.when(expired, F.col("numvaccines"))).alias("expired"),
    )
    out = t.vaccinationstations.select("name").join(totals, "name", "left")
    return out.select(
        "name",
        F.coalesce(F.col("stock"), F.lit(0)).cast("long").alias("stock"),
        F.coalesce(F.col("expired"), F.lit(0)).cast("long").alias("expired"),
    )


# ---------------------------------------------------------------- sessions and doses


def session_batch_usage_frame(t: Tables) -> DataFrame:
    attendees = (
        distinct_doses(t)
        .filter(F.col("patientssno").isNotNull())
        .groupBy("vaccinationdate", "location")
        .agg(F.count(F.lit(1)).alias("attendees"))
    )
    sizes = t.vaccinebatch.select("batchid", "numvaccines")
    sessions = t.vaccinations.select("vaccinationdate", "location", "batchid")
    joined = sessions.join(attendees, ["vaccinationdate", "location"], "left").join(sizes, "batchid", "left")
    att = F.coalesce(F.col("attendees"), F.lit(0))
    usage = F.when(F.col("numvaccines") != 0, att.cast("double") / F.col("numvaccines"))
    return joined.select(
        "vaccinationdate",
        "location",
        "batchid",
        att.cast("long").alias("attendees"),
        F.col("numvaccines").cast("int"),
        usage.cast("double").alias("usage"),
    )


def session_batch_usage(spark: SparkSession, source) -> DataFrame:
    """Per session: distinct attendees, its batch's size and the share of the batch used."""
    return session_batch_usage_frame(tables_of(spark, source))


def reserve_estimate(spark: SparkSession, source, k: float = 1.0) -> DataFrame:
    """Share of a batch to hold in reserve: 100 * (mean + k * sample stddev) of session usage.

    Sessions with unknown usage (unknown batch or size 0) are skipped;
    sessions without attendees count as 0.  Not capped at 100.
    """
    usage = session_batch_usage_frame(tables_of(spark, source)).filter(F.col("usage").isNotNull())
    stats = mean_plus_stddev(usage, "usage", k)
    return stats.select(
        F.col("n").cast("long").alias("sessions"),
        F.col("mean").cast("double").alias("mean_use"),
        F.col("stddev").cast("double").alias("stddev_use"),
        (F.col("mean_plus_stddev") * 100).cast("double").alias("reserve_percent"),
    )


def sessions_without_attendees(spark: SparkSession, source) -> DataFrame:
    """Sessions at which no dose was recorded (a dose with a null patient still counts)."""
    t = tables_of(spark, source)
    doses = t.vaccinepatients.select("vaccinationdate", "location").distinct()
    return t.vaccinations.join(doses, ["vaccinationdate", "location"], "left_anti").select(
        "vaccinationdate", "location", "batchid"
    )


def doses_without_session(spark: SparkSession, source) -> DataFrame:
    """Distinct dose records whose date and site match no vaccination session."""
    t = tables_of(spark, source)
    sessions = t.vaccinations.select("vaccinationdate", "location")
    return distinct_doses(t).join(sessions, ["vaccinationdate", "location"], "left_anti").select(
        "vaccinationdate", "location", "patientssno"
    )


def expired_batch_doses(spark: SparkSession, source) -> DataFrame:
    """Doses given after the expiration date of the batch their session used."""
    t = tables_of(spark, source)
    expiry = t.vaccinebatch.select("batchid", "expirationdate")
    doses = batched_doses(t).join(expiry, "batchid")
    return doses.filter(F.col("expirationdate") < F.col("vaccinationdate")).select(
        "patientssno", "vaccinationdate", "location", "batchid", "expirationdate"
    )


def product_mix_by_station(spark: SparkSession, source) -> DataFrame:
    """Share of each site's doses given with each product."""
    doses = batched_doses(tables_of(spark, source))
    counts = doses.groupBy("location", "vaccineid").agg(F.count(F.lit(1)).alias("doses"))
    # The window runs over the aggregated (site, product) rows only.
    site_total = F.sum("doses").over(Window.partitionBy("location"))
    return counts.select(
        "location", "vaccineid", F.col("doses").cast("long"), (F.col("doses") / site_total).cast("double").alias("share")
    )


def station_daily_running_totals(spark: SparkSession, source) -> DataFrame:
    """Doses and distinct people per site and day, with each site's running dose total."""
    doses = distinct_doses(tables_of(spark, source))
    # Distinct doses of one site and day are of different people.
    daily = doses.groupBy("location", "vaccinationdate").agg(
        F.count(F.lit(1)).alias("doses"), F.count("patientssno").alias("patients")
    )
    out = running_sum(daily, "vaccinationdate", "doses", ["location"], "running_doses")
    return out.select(
        "location",
        "vaccinationdate",
        F.col("doses").cast("long"),
        F.col("patients").cast("long"),
        F.col("running_doses").cast("long"),
    )


def top_stations_by_doses(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k sites with the most distinct dose records, ties broken by site name."""
    doses = distinct_doses(tables_of(spark, source))
    counts = doses.groupBy("location").agg(F.count(F.lit(1)).alias("doses"))
    ranked = top_k(counts, [F.desc("doses"), F.asc("location")], k)
    return ranked.select("rank", "location", F.col("doses").cast("long"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STAFF_ON_DUTY_SQL = f"""
SELECT st.ssno, st.name, st.phone, st.role,
       CASE WHEN st.vaccinationstatus = 1 THEN true WHEN st.vaccinationstatus = 0 THEN false END AS vaccinationstatus
FROM shifts sh JOIN staffmembers st ON st.ssno = sh.worker
WHERE sh.weekday = dayname(DATE '{DEFAULT_DAY}')
  AND EXISTS (SELECT 1 FROM vaccinations v WHERE v.vaccinationdate = DATE '{DEFAULT_DAY}' AND v.location = sh.station)
"""

STAFF_AVAILABLE_SQL = """
SELECT st.ssno, st.name
FROM staffmembers st JOIN shifts sh ON sh.worker = st.ssno
JOIN vaccinationstations vs ON vs.name = sh.station
WHERE st.role = 'doctor' AND sh.weekday = 'Wednesday' AND contains(vs.address, 'KIVILAHTI')
"""

DUTY_ROSTER_BY_DATE_SQL = """
SELECT DISTINCT v.vaccinationdate, v.location, st.ssno, st.role
FROM vaccinations v
JOIN shifts sh ON sh.station = v.location AND sh.weekday = dayname(v.vaccinationdate)
JOIN staffmembers st ON st.ssno = sh.worker
"""

STAFF_EXPOSURE_BY_DAY_SQL = """
WITH roster AS (
  SELECT DISTINCT v.vaccinationdate, v.location, st.ssno
  FROM vaccinations v
  JOIN shifts sh ON sh.station = v.location AND sh.weekday = dayname(v.vaccinationdate)
  JOIN staffmembers st ON st.ssno = sh.worker
),
d AS (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients WHERE patientssno IS NOT NULL)
SELECT r.ssno, r.vaccinationdate, CAST(count(DISTINCT r.location) AS BIGINT) AS sessions,
       CAST(count(DISTINCT d.patientssno) AS BIGINT) AS patients
FROM roster r LEFT JOIN d ON d.vaccinationdate = r.vaccinationdate AND d.location = r.location
GROUP BY r.ssno, r.vaccinationdate
"""

STAFF_SHIFT_MATRIX_SQL = "SELECT station, " + ", ".join(
    f"CAST(count(DISTINCT worker) FILTER (WHERE weekday = '{w}') AS BIGINT) AS {w}" for w in WEEKDAYS
) + " FROM shifts GROUP BY station"

UNVACCINATED_STAFF_BY_STATION_SQL = """
WITH r AS (SELECT DISTINCT sh.station, st.ssno, st.vaccinationstatus
           FROM shifts sh LEFT JOIN staffmembers st ON st.ssno = sh.worker)
SELECT station,
  CAST(count(DISTINCT ssno) AS BIGINT) AS workers,
  CAST(count(DISTINCT ssno) FILTER (WHERE vaccinationstatus = 0) AS BIGINT) AS unvaccinated,
  CAST(count(DISTINCT ssno) FILTER (WHERE ssno IS NOT NULL AND (vaccinationstatus IS NULL OR vaccinationstatus NOT IN (0, 1))) AS BIGINT) AS unknown_status
FROM r GROUP BY station
"""

_LATEST_ARRIVALS = """
latest AS (
  SELECT t.batchid, t.arrivaldestination
  FROM transportationlog t
  WHERE t.arrivaldate = (SELECT max(arrivaldate) FROM transportationlog t2 WHERE t2.batchid = t.batchid)
)"""

BATCH_LOCATIONS_SQL = f"""
WITH {_LATEST_ARRIVALS}
SELECT l.batchid, b.location, l.arrivaldestination AS lastlocation
FROM latest l JOIN vaccinebatch b ON b.batchid = l.batchid
"""

MISPLACED_BATCHES_SQL = f"""
WITH {_LATEST_ARRIVALS}
SELECT l.batchid, vs.phone
FROM latest l JOIN vaccinebatch b ON b.batchid = l.batchid
JOIN vaccinationstations vs ON vs.name = l.arrivaldestination
WHERE b.location <> l.arrivaldestination
"""

TRANSIT_DAYS_BY_ROUTE_SQL = """
SELECT departuredestination, arrivaldestination, CAST(count(*) AS BIGINT) AS legs,
       CAST(avg(arrivaldate - departuredate) AS DOUBLE) AS mean_days,
       CAST(max(arrivaldate - departuredate) AS INTEGER) AS max_days,
       CAST(count(*) FILTER (WHERE arrivaldate < departuredate) AS BIGINT) AS negative_legs
FROM (SELECT DISTINCT * FROM transportationlog) GROUP BY ALL
"""

BATCH_MOVEMENT_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transportationlog),
agg AS (SELECT batchid, count(*) AS legs, min(departuredate) AS fd, max(arrivaldate) AS la FROM t GROUP BY batchid),
sites AS (
  SELECT batchid, count(DISTINCT s) AS n FROM (
    SELECT batchid, departuredestination AS s FROM t UNION ALL SELECT batchid, arrivaldestination FROM t
  ) WHERE s IS NOT NULL GROUP BY batchid
)
SELECT b.batchid, b.location, CAST(coalesce(a.legs, 0) AS BIGINT) AS legs, a.fd AS first_departure,
       a.la AS last_arrival, CAST(coalesce(s.n, 0) AS BIGINT) AS sites,
       CASE WHEN coalesce(a.legs, 0) = 0 THEN NULL
            ELSE EXISTS (SELECT 1 FROM t WHERE t.batchid = b.batchid AND t.arrivaldate = a.la
                         AND t.arrivaldestination = b.location) END AS ends_at_location
FROM vaccinebatch b LEFT JOIN agg a ON a.batchid = b.batchid LEFT JOIN sites s ON s.batchid = b.batchid
"""

SITE_WEEKLY_UTILISATION_SQL = """
WITH w AS (
  SELECT location, CAST(date_trunc('week', vaccinationdate) AS DATE) AS week_start, count(*) AS doses
  FROM (SELECT DISTINCT * FROM vaccinepatients) GROUP BY ALL
),
s AS (
  SELECT w.location, w.week_start, sum(b.numvaccines) AS stock
  FROM w JOIN vaccinebatch b ON b.location = w.location
  WHERE b.dateproduced <= w.week_start AND b.expirationdate >= w.week_start
  GROUP BY ALL
)
SELECT w.location, w.week_start, CAST(w.doses AS BIGINT) AS doses, CAST(s.stock AS BIGINT) AS stock,
       CASE WHEN s.stock > 0 THEN CAST(w.doses AS DOUBLE) / s.stock END AS utilisation
FROM w LEFT JOIN s ON s.location = w.location AND s.week_start = w.week_start
"""

COLD_CHAIN_RISK_SQL = """
SELECT t.batchid, b.vaccineid, t.departuredestination, t.arrivaldestination, t.departuredate, t.arrivaldate,
       CAST(t.arrivaldate - t.departuredate AS INTEGER) AS transit_days
FROM (SELECT DISTINCT * FROM transportationlog) t
JOIN vaccinebatch b ON b.batchid = t.batchid
WHERE b.vaccineid IN (SELECT id FROM vaccinetype WHERE tempmax < 0)
  AND t.arrivaldate - t.departuredate > 1
"""

STOCK_BY_STATION_SQL = """
SELECT vs.name, CAST(sum(b.numvaccines) AS BIGINT) AS totalnoofvaccines
FROM vaccinationstations vs LEFT JOIN vaccinebatch b ON b.location = vs.name GROUP BY vs.name
"""

STOCK_BY_STATION_TYPE_SQL = """
SELECT vs.name, b.vaccineid, CAST(sum(b.numvaccines) AS BIGINT) AS noofvaccines
FROM vaccinationstations vs LEFT JOIN vaccinebatch b ON b.location = vs.name GROUP BY vs.name, b.vaccineid
"""

UNEXPIRED_STOCK_BY_STATION_SQL = f"""
SELECT vs.name,
  CAST(coalesce(sum(b.numvaccines) FILTER (WHERE b.dateproduced <= DATE '{DEFAULT_AS_OF}' AND b.expirationdate >= DATE '{DEFAULT_AS_OF}'), 0) AS BIGINT) AS stock,
  CAST(coalesce(sum(b.numvaccines) FILTER (WHERE b.expirationdate < DATE '{DEFAULT_AS_OF}'), 0) AS BIGINT) AS expired
FROM vaccinationstations vs LEFT JOIN vaccinebatch b ON b.location = vs.name GROUP BY vs.name
"""

_USAGE_CTE = """
att AS (
  SELECT vaccinationdate, location, count(*) AS n
  FROM (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients WHERE patientssno IS NOT NULL)
  GROUP BY ALL
),
usage AS (
  SELECT v.vaccinationdate, v.location, v.batchid, CAST(coalesce(att.n, 0) AS BIGINT) AS attendees,
         CAST(b.numvaccines AS INTEGER) AS numvaccines,
         CASE WHEN b.numvaccines <> 0 THEN CAST(coalesce(att.n, 0) AS DOUBLE) / b.numvaccines END AS usage
  FROM vaccinations v
  LEFT JOIN att ON att.vaccinationdate = v.vaccinationdate AND att.location = v.location
  LEFT JOIN vaccinebatch b ON b.batchid = v.batchid
)"""

SESSION_BATCH_USAGE_SQL = f"WITH {_USAGE_CTE} SELECT * FROM usage"

RESERVE_ESTIMATE_SQL = f"""
WITH {_USAGE_CTE}
SELECT CAST(count(usage) AS BIGINT) AS sessions, CAST(avg(usage) AS DOUBLE) AS mean_use,
       CAST(stddev_samp(usage) AS DOUBLE) AS stddev_use,
       CAST(100 * (avg(usage) + stddev_samp(usage)) AS DOUBLE) AS reserve_percent
FROM usage WHERE usage IS NOT NULL
"""

SESSIONS_WITHOUT_ATTENDEES_SQL = """
SELECT v.vaccinationdate, v.location, v.batchid FROM vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM vaccinepatients p WHERE p.vaccinationdate = v.vaccinationdate AND p.location = v.location)
"""

DOSES_WITHOUT_SESSION_SQL = """
SELECT DISTINCT p.vaccinationdate, p.location, p.patientssno FROM vaccinepatients p
WHERE NOT EXISTS (SELECT 1 FROM vaccinations v WHERE v.vaccinationdate = p.vaccinationdate AND v.location = p.location)
"""

EXPIRED_BATCH_DOSES_SQL = f"""
WITH {DOSE_FACTS_CTE}
SELECT patientssno, vaccinationdate, location, batchid, expirationdate FROM dose_facts
WHERE has_batch AND expirationdate < vaccinationdate
"""

PRODUCT_MIX_BY_STATION_SQL = f"""
WITH {DOSE_FACTS_CTE},
c AS (SELECT location, vaccineid, count(*) AS doses FROM dose_facts WHERE has_batch GROUP BY ALL)
SELECT location, vaccineid, CAST(doses AS BIGINT) AS doses,
       CAST(doses AS DOUBLE) / sum(doses) OVER (PARTITION BY location) AS share
FROM c
"""

STATION_DAILY_RUNNING_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT vaccinationdate, location, patientssno FROM vaccinepatients),
daily AS (SELECT location, vaccinationdate, count(*) AS doses, count(DISTINCT patientssno) AS patients FROM d GROUP BY ALL)
SELECT location, vaccinationdate, CAST(doses AS BIGINT) AS doses, CAST(patients AS BIGINT) AS patients,
       CAST(sum(doses) OVER (PARTITION BY location ORDER BY vaccinationdate) AS BIGINT) AS running_doses
FROM daily
"""

SESSION_STAFFING_SQL = """
WITH s AS (SELECT DISTINCT vaccinationdate, location FROM vaccinations),
r AS (SELECT DISTINCT sh.station, sh.weekday, st.ssno, st.role
      FROM shifts sh JOIN staffmembers st ON st.ssno = sh.worker)
SELECT s.vaccinationdate, s.location,
  CAST(count(DISTINCT r.ssno) FILTER (WHERE r.role = 'doctor') AS BIGINT) AS doctors,
  CAST(count(DISTINCT r.ssno) FILTER (WHERE r.role = 'nurse') AS BIGINT) AS nurses
FROM s LEFT JOIN r ON r.station = s.location AND r.weekday = dayname(s.vaccinationdate)
GROUP BY s.vaccinationdate, s.location
"""

BATCH_REMAINING_DOSES_SQL = """
WITH a AS (
  SELECT vaccinationdate, location, count(*) AS n
  FROM (SELECT DISTINCT * FROM vaccinepatients) GROUP BY ALL
),
u AS (SELECT v.batchid, sum(a.n) AS used FROM vaccinations v
      JOIN a ON a.vaccinationdate = v.vaccinationdate AND a.location = v.location GROUP BY v.batchid)
SELECT b.batchid, b.location, CAST(b.numvaccines AS INTEGER) AS numvaccines,
       CAST(coalesce(u.used, 0) AS BIGINT) AS used,
       CAST(b.numvaccines - coalesce(u.used, 0) AS BIGINT) AS remaining, b.expirationdate
FROM vaccinebatch b LEFT JOIN u ON u.batchid = b.batchid
"""

EXPIRED_UNUSED_DOSES_SQL = f"""
WITH r AS ({BATCH_REMAINING_DOSES_SQL})
SELECT location, CAST(date_trunc('month', expirationdate) AS DATE) AS expiry_month,
       CAST(count(*) AS BIGINT) AS batches, CAST(sum(remaining) AS BIGINT) AS wasted
FROM r WHERE expirationdate < DATE '2022-07-02' AND remaining > 0
GROUP BY ALL
"""

TOP_STATIONS_BY_DOSES_SQL = """
WITH c AS (SELECT location, count(*) AS doses FROM (SELECT DISTINCT * FROM vaccinepatients) GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY doses DESC, location COLLATE "C") AS INTEGER) AS rank, location,
       CAST(doses AS BIGINT) AS doses
FROM c ORDER BY doses DESC, location COLLATE "C" LIMIT 10
"""
