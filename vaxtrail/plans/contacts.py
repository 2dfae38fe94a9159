"""Contact tracing: people and staff exposed through a worker's home site and shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.operators.graph import connected_components, reachable_levels
from vaxtrail.operators.relational import scalar_value
from vaxtrail.plans.facts import distinct_doses
from vaxtrail.plans.logistics import duty_roster_by_date
from vaxtrail.session import checkpoint_root
from vaxtrail.sources.tables import Tables, tables_of

DEFAULT_END = "2021-05-15"
DEFAULT_DAYS = 10


def _worker_value(t: Tables, worker: str | None) -> Column:
    """The worker as a column: the given ssno, or by default the smallest staff ssno.

    The default is an uncorrelated scalar subquery, so it is evaluated inside
    the job rather than collected to the driver.
    """
    if worker is not None:
        return F.lit(worker)
    return scalar_value(t.staffmembers.select(F.min("ssno").alias("ssno")), "ssno")


def _active_sites(t: Tables) -> DataFrame:
    """Sites that ever held a vaccination session."""
    return t.vaccinations.select(F.col("location").alias("site")).distinct()


def _known_shifts(t: Tables) -> DataFrame:
    """Distinct (station, weekday, worker) shifts of workers known to staffmembers."""
    staff = t.staffmembers.select(F.col("ssno").alias("worker"))
    return t.shifts.select("station", "weekday", "worker").distinct().join(staff, "worker", "left_semi")


def _home_slots(t: Tables, frontier: DataFrame) -> DataFrame:
    """Home site and each weekday worked (``src, site, weekday``) of workers in ``frontier`` (column ``id``)."""
    staff = t.staffmembers.select("ssno", "hospital")
    home = frontier.join(staff, frontier["id"] == staff["ssno"]).select(F.col("id").alias("src"), F.col("hospital").alias("site"))
    days = t.shifts.select(F.col("worker").alias("src"), "weekday").distinct()
    return home.join(_active_sites(t), "site", "left_semi").join(days, "src")


def reached_staff(t: Tables, frontier: DataFrame) -> DataFrame:
    """Everyone (``id``) with a shift in a slot of the frontier, its own workers included.

    Slots are made distinct before they meet the shifts, so a busy slot is
    joined once however many frontier workers share it.
    """
    slots = _home_slots(t, frontier).select("site", "weekday").distinct()
    others = _known_shifts(t).select(F.col("station").alias("site"), "weekday", F.col("worker").alias("id"))
    return slots.join(others, ["site", "weekday"]).select("id").distinct()


def contact_step(t: Tables, frontier: DataFrame) -> DataFrame:
    """Staff contacts of every worker in ``frontier`` (column ``id``), for few workers.

    A worker's contacts have a shift at exactly the worker's home site on a
    weekday the worker works (at any station), provided the site ever held a
    session.  Output: ``src`` (frontier worker) and ``id`` (contact); the
    frontier worker itself is not its own contact.
    """
    slots = _home_slots(t, frontier)
    others = _known_shifts(t).select(F.col("station").alias("site"), "weekday", F.col("worker").alias("id"))
    return slots.join(others, ["site", "weekday"]).filter(F.col("id") != F.col("src")).select("src", "id").distinct()


def patient_contacts(
    spark: SparkSession, source, worker: str | None = None, end: str = DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """People vaccinated at a worker's home site from ``end - days`` to ``end`` (inclusive).

    Shifts are not consulted.  ``worker`` defaults to the smallest staff
    ssno.  An unknown worker gives no rows.
    """
    t = tables_of(spark, source)
    w = _worker_value(t, worker)
    hi = F.lit(end).cast("date")
    lo = F.date_sub(hi, days)
    site = t.staffmembers.filter(F.col("ssno") == w).select(F.col("hospital").alias("location"))
    sessions = (
        t.vaccinations.filter(F.col("vaccinationdate").between(lo, hi))
        .select("vaccinationdate", "location")
        .join(site, "location", "left_semi")
    )
    doses = (
        distinct_doses(t)
        .filter(F.col("vaccinationdate").between(lo, hi))
        .join(sessions, ["vaccinationdate", "location"], "left_semi")
    )
    people = t.patients.select(F.col("ssno").alias("patientssno"), "name")
    return people.join(doses, "patientssno", "left_semi").select("patientssno", "name").distinct()


def contact_counts_by_worker(spark: SparkSession, source, end: str = DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """For every staff member, the number of their patient contacts (0 when none).

    All workers are answered in one job: distinct known patients are counted
    per site over the date range, then attached to each worker's home site.
    """
    t = tables_of(spark, source)
    hi = F.lit(end).cast("date")
    lo = F.date_sub(hi, days)
    sessions = t.vaccinations.filter(F.col("vaccinationdate").between(lo, hi)).select("vaccinationdate", "location")
    doses = (
        distinct_doses(t)
        .filter(F.col("vaccinationdate").between(lo, hi))
        .join(sessions, ["vaccinationdate", "location"], "left_semi")
    )
    known = doses.join(t.patients.select(F.col("ssno").alias("patientssno")), "patientssno", "left_semi")
    per_site = known.groupBy(F.col("location").alias("hospital")).agg(F.count_distinct("patientssno").alias("contacts"))
    staff = t.staffmembers.select("ssno", "hospital")
    out = staff.join(per_site, "hospital", "left")
    return out.select("ssno", "hospital", F.coalesce(F.col("contacts"), F.lit(0)).cast("long").alias("contacts"))


def staff_contacts(spark: SparkSession, source, worker: str | None = None) -> DataFrame:
    """Other staff sharing a weekday shift at the worker's home site, if that site ever held a session.

    No date filter applies.  ``worker`` defaults to the smallest staff ssno.
    An unknown worker gives no rows.
    """
    t = tables_of(spark, source)
    start = t.staffmembers.filter(F.col("ssno") == _worker_value(t, worker)).select(F.col("ssno").alias("id"))
    found = contact_step(t, start).select("id").distinct()
    staff = t.staffmembers.select("ssno", "name")
    return staff.join(found, staff["ssno"] == found["id"], "left_semi").select("ssno", "name").distinct()


def contact_exposure_closure(spark: SparkSession, source, worker: str | None = None) -> DataFrame:
    """Staff reachable from a worker through repeated staff contacts, with the fewest steps.

    Level 1 is the worker's staff contacts; level k+1 the new contacts of
    level k.  A breadth-first search over joins, checkpointed per level.
    """
    t = tables_of(spark, source)
    start = t.staffmembers.filter(F.col("ssno") == _worker_value(t, worker)).select(F.col("ssno").alias("id"))
    levels = reachable_levels(start, lambda frontier: reached_staff(t, frontier))
    staff = t.staffmembers.select("ssno", "name")
    return levels.join(staff, levels["id"] == staff["ssno"]).select("ssno", "name", "level")


def staff_contact_components(spark: SparkSession, source) -> DataFrame:
    """Clusters of staff linked by shared (station, weekday) shifts at sites that hold sessions.

    Each (station, weekday) slot is a group node that its workers link to;
    components are found by label propagation, never by listing all pairs.
    Output per staff member: ssno, component (smallest ssno in the cluster),
    size.
    """
    t = tables_of(spark, source)
    nodes = t.staffmembers.select(F.col("ssno").alias("node")).filter(F.col("node").isNotNull()).distinct()
    shifts = _known_shifts(t).join(
        _active_sites(t).select(F.col("site").alias("station")), "station", "left_semi"
    )
    memberships = shifts.select(F.col("worker").alias("node"), F.struct("station", "weekday").alias("group"))
    labels = connected_components(nodes, memberships)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    staff = t.staffmembers.select("ssno")
    out = staff.join(labels, staff["ssno"] == labels["node"], "left").join(sizes, "component", "left")
    return out.select("ssno", "component", F.col("size").cast("long"))


def exposure_chains(
    spark: SparkSession, source, worker: str | None = None, positive_on: str = "2021-05-15", until: str = "2021-05-31",
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Everyone who may have been infected at sessions after a worker's positive test, directly or through others.

    A session is risky if the worker was there in the ``days`` days up to the
    test, or if someone there had been at a risky session 1 to ``days`` days
    before.  Risky sessions are found in rounds, each checkpointed; as every
    link leads to a later day, there are at most as many rounds as days.
    Output: ssno, staff, first_exposed, last_exposed, sessions.
    """
    t = tables_of(spark, source)
    checkpoint_root(spark)
    tested = F.lit(positive_on).cast("date")
    session = ["vaccinationdate", "location"]
    period = F.col("vaccinationdate").between(F.date_sub(tested, days), F.greatest(tested, F.lit(until).cast("date")))
    sessions = t.vaccinations.where(period).select(*session).distinct()
    people = t.vaccinepatients.where(period & F.col("patientssno").isNotNull()).select(*session, F.col("patientssno").alias("ssno"))
    roster = duty_roster_by_date(spark, t).where(period).select(*session, "ssno")
    present = people.join(sessions, session, "left_semi").union(roster).distinct().checkpoint()
    infected = F.col("ssno") == _worker_value(t, worker)
    known = t.staffmembers.select("ssno").distinct()
    risky = present.where(infected & (F.col("vaccinationdate") <= tested)).join(known, "ssno", "left_semi").select(*session).distinct().checkpoint()
    new = risky
    while not new.isEmpty():
        carriers = present.join(new, session, "left_semi").select("ssno", F.col("vaccinationdate").alias("met")).distinct()
        gap = F.datediff("vaccinationdate", "met")
        later = present.where(F.col("vaccinationdate") <= F.lit(until).cast("date")).join(risky, session, "left_anti")
        new = later.join(carriers, "ssno").where(gap.between(1, days)).select(*session).distinct().checkpoint()
        risky = risky.union(new).checkpoint()
    exposed = present.join(risky, session, "left_semi").where(~infected).groupBy("ssno").agg(
        F.min("vaccinationdate").alias("first_exposed"), F.max("vaccinationdate").alias("last_exposed"), F.count("*").alias("sessions")
    )
    staff = F.coalesce("staff", F.lit(False)).alias("staff")
    return exposed.join(known.withColumn("staff", F.lit(True)), "ssno", "left").select("ssno", staff, "first_exposed", "last_exposed", "sessions")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEFAULT_WORKER_SQL = "(SELECT min(ssno) FROM staffmembers)"

PATIENT_CONTACTS_SQL = f"""
SELECT DISTINCT p.ssno AS patientssno, p.name
FROM vaccinations v
JOIN vaccinepatients d ON d.vaccinationdate = v.vaccinationdate AND d.location = v.location
JOIN patients p ON p.ssno = d.patientssno
WHERE v.location = (SELECT hospital FROM staffmembers WHERE ssno = {_DEFAULT_WORKER_SQL})
  AND v.vaccinationdate BETWEEN DATE '{DEFAULT_END}' - INTERVAL {DEFAULT_DAYS} DAY AND DATE '{DEFAULT_END}'
"""

STAFF_CONTACTS_SQL = f"""
WITH w AS (SELECT ssno, hospital FROM staffmembers WHERE ssno = {_DEFAULT_WORKER_SQL})
SELECT DISTINCT st.ssno, st.name
FROM w
JOIN shifts mine ON mine.worker = w.ssno
JOIN shifts other ON other.station = w.hospital AND other.weekday = mine.weekday
JOIN staffmembers st ON st.ssno = other.worker
WHERE st.ssno <> w.ssno AND EXISTS (SELECT 1 FROM vaccinations v WHERE v.location = w.hospital)
"""

CONTACT_COUNTS_BY_WORKER_SQL = f"""
WITH c AS (
  SELECT v.location, count(DISTINCT p.ssno) AS n
  FROM vaccinations v
  JOIN vaccinepatients d ON d.vaccinationdate = v.vaccinationdate AND d.location = v.location
  JOIN patients p ON p.ssno = d.patientssno
  WHERE v.vaccinationdate BETWEEN DATE '{DEFAULT_END}' - INTERVAL {DEFAULT_DAYS} DAY AND DATE '{DEFAULT_END}'
  GROUP BY v.location
)
SELECT s.ssno, s.hospital, CAST(coalesce(c.n, 0) AS BIGINT) AS contacts
FROM staffmembers s LEFT JOIN c ON c.location = s.hospital
"""

_CONTACT_EDGES_SQL = """
edges AS (
  SELECT DISTINCT a.ssno AS src, st.ssno AS dst
  FROM staffmembers a
  JOIN shifts mine ON mine.worker = a.ssno
  JOIN shifts other ON other.station = a.hospital AND other.weekday = mine.weekday
  JOIN staffmembers st ON st.ssno = other.worker
  WHERE st.ssno <> a.ssno AND EXISTS (SELECT 1 FROM vaccinations v WHERE v.location = a.hospital)
)"""

CONTACT_EXPOSURE_CLOSURE_SQL = f"""
WITH RECURSIVE w AS (SELECT {_DEFAULT_WORKER_SQL} AS ssno),
{_CONTACT_EDGES_SQL},
reach(ssno, level) AS (
  SELECT ssno, 0 FROM w
  UNION
  SELECT e.dst, r.level + 1 FROM reach r JOIN edges e ON e.src = r.ssno
  WHERE r.level < (SELECT count(*) FROM staffmembers)
)
SELECT DISTINCT r.ssno, s.name, CAST(min(r.level) AS INTEGER) AS level
FROM reach r JOIN staffmembers s ON s.ssno = r.ssno
WHERE r.ssno <> (SELECT ssno FROM w)
GROUP BY r.ssno, s.name
"""

STAFF_CONTACT_COMPONENTS_SQL = """
WITH RECURSIVE ks AS (
  SELECT DISTINCT station, weekday, worker FROM shifts
  WHERE worker IN (SELECT ssno FROM staffmembers) AND station IN (SELECT location FROM vaccinations)
),
links AS (SELECT DISTINCT a.worker AS x, b.worker AS y FROM ks a JOIN ks b ON a.station = b.station AND a.weekday = b.weekday),
reach(start, node) AS (
  SELECT ssno, ssno FROM staffmembers WHERE ssno IS NOT NULL
  UNION
  SELECT r.start, l.y FROM reach r JOIN links l ON l.x = r.node
),
comp AS (SELECT start AS ssno, min(node) AS component FROM reach GROUP BY start),
sized AS (SELECT ssno, component, count(*) OVER (PARTITION BY component) AS size FROM comp)
SELECT s.ssno, z.component, CAST(z.size AS BIGINT) AS size FROM staffmembers s LEFT JOIN sized z ON z.ssno = s.ssno
"""

EXPOSURE_CHAINS_SQL = f"""
WITH RECURSIVE present AS (
  SELECT v.vaccinationdate AS day, v.location, p.patientssno AS ssno
  FROM vaccinations v JOIN vaccinepatients p USING (vaccinationdate, location) WHERE p.patientssno IS NOT NULL
  UNION
  SELECT v.vaccinationdate, v.location, st.ssno
  FROM vaccinations v
  JOIN shifts sh ON sh.station = v.location AND sh.weekday = dayname(v.vaccinationdate)
  JOIN staffmembers st ON st.ssno = sh.worker
),
near AS (SELECT * FROM present WHERE day BETWEEN DATE '2021-05-05' AND DATE '2021-05-31'),
risky(day, location) AS (
  SELECT day, location FROM near WHERE ssno = {_DEFAULT_WORKER_SQL} AND day <= DATE '2021-05-15'
  UNION
  SELECT b.day, b.location
  FROM risky r JOIN near a ON a.day = r.day AND a.location = r.location
  JOIN near b ON b.ssno = a.ssno AND b.day BETWEEN a.day + 1 AND a.day + 10
)
SELECT ssno, ssno IN (SELECT ssno FROM staffmembers) AS staff, min(day) AS first_exposed, max(day) AS last_exposed, count(*) AS sessions
FROM near JOIN risky USING (day, location) WHERE ssno <> {_DEFAULT_WORKER_SQL} GROUP BY ssno
"""
