"""Contact graphs against brute force; approximate and predictive jobs against their bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import run_sql
from vaxtrail.plans import approx, contacts, models
from vaxtrail.sources.tables import Tables


def _frames(sf001):
    staff = run_sql(sf001, "SELECT ssno, hospital FROM staffmembers")
    shifts = run_sql(sf001, "SELECT DISTINCT station, weekday, worker FROM shifts")
    active = set(run_sql(sf001, "SELECT DISTINCT location FROM vaccinations")["location"])
    return staff, shifts, active


def _contacts_of(worker, staff, shifts, active):
    home = dict(zip(staff.ssno, staff.hospital))
    if worker not in home or home[worker] not in active:
        return set()
    days = set(shifts[shifts.worker == worker].weekday)
    known = set(staff.ssno)
    rows = shifts[(shifts.station == home[worker]) & shifts.weekday.isin(days) & shifts.worker.isin(known)]
    return set(rows.worker) - {worker}


def test_exposure_closure_matches_breadth_first_search(spark, sf001):
    staff, shifts, active = _frames(sf001)
    worker = min(staff.ssno)
    want, seen, frontier, level = {}, {worker}, {worker}, 0
    while frontier:
        level += 1
        nxt = set()
        for w in frontier:
            nxt |= _contacts_of(w, staff, shifts, active) - seen
        for s in nxt:
            want[s] = level
        seen |= nxt
        frontier = nxt
    got = {r["ssno"]: r["level"] for r in contacts.contact_exposure_closure(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_contact_components_match_union_find(spark, sf001):
    staff, shifts, active = _frames(sf001)
    parent = {s: s for s in staff.ssno}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    slots = defaultdict(list)
    for r in shifts.itertuples():
        if r.worker in parent and r.station in active:
            slots[(r.station, r.weekday)].append(r.worker)
    for members in slots.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r["ssno"]: (r["component"], r["size"]) for r in contacts.staff_contact_components(spark, sf001).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["location"]: r["patients_estimate"] for r in approx.approx_distinct_patients_by_station(spark, sf001).collect()}
    exact = run_sql(sf001, "SELECT location, count(DISTINCT patientssno) AS n FROM vaccinepatients GROUP BY location")
    assert set(est) == set(exact.location)
    for loc, n in zip(exact.location, exact.n):
        assert abs(est[loc] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_bound(spark, sf001):
    ages = (
        models.batched_doses(Tables(spark, sf001))
        .join(Tables(spark, sf001).patients.select(F.col("ssno").alias("patientssno"), "dateofbirth"), "patientssno")
        .filter(F.col("dateofbirth").isNotNull())
        .select("vaccineid", models.age_in_years(F.col("dateofbirth"), F.col("vaccinationdate")).alias("age"))
        .toPandas()
    )
    for r in approx.approx_age_quantiles(spark, sf001).collect():
        values = np.sort(ages[ages.vaccineid == r["vaccineid"]].age.to_numpy())
        n = len(values)
        target = math.ceil(r["quantile"] * n)
        positions = np.nonzero(values == r["age"])[0] + 1
        assert np.min(np.abs(positions - target)) <= 0.01 * n


def test_approx_top_symptoms(spark, sf001):
    exact = run_sql(sf001, "SELECT symptom, count(*) AS n FROM diagnosis GROUP BY symptom ORDER BY n DESC, symptom")
    got = [(r["symptom"], r["reports_estimate"]) for r in approx.approx_top_symptoms(spark, sf001).collect()]
    assert got == [(s, float(n)) for s, n in zip(exact.symptom[:10], exact.n[:10])]


def test_attendance_forecast_beats_weekday_baseline(spark, sf001):
    fc = models.attendance_forecast(spark, sf001).toPandas()
    actual = run_sql(
        sf001,
        "SELECT location, vaccinationdate AS date, count(*) AS n FROM (SELECT DISTINCT * FROM vaccinepatients) "
        "WHERE vaccinationdate BETWEEN DATE '2022-06-05' AND DATE '2022-07-02' GROUP BY ALL",
    )
    history = run_sql(
        sf001,
        "SELECT location, vaccinationdate AS date, count(*) AS n FROM (SELECT DISTINCT * FROM vaccinepatients) "
        "WHERE vaccinationdate >= DATE '2022-04-10' AND vaccinationdate < DATE '2022-06-05' GROUP BY ALL",
    )
    sites = set(run_sql(sf001, "SELECT DISTINCT location FROM vaccinations WHERE vaccinationdate < DATE '2022-06-05'").location)
    assert set(fc.location) == sites and len(fc) == 28 * len(sites)
    act = {(r.location, str(r.date)[:10]): r.n for r in actual.itertuples()}
    base = defaultdict(float)
    for r in history.itertuples():
        base[(r.location, r.date.weekday())] += r.n / 8
    sae = sum(abs(r.forecast - act.get((r.location, str(r.date)[:10]), 0)) for r in fc.itertuples())
    base_sae = sum(
        abs(base[(r.location, r.date.weekday())] - act.get((r.location, str(r.date)[:10]), 0)) for r in fc.itertuples()
    )
    assert (fc.forecast >= 0).all()
    assert sae <= 1.05 * base_sae


def test_symptom_report_classifier_is_calibrated(spark, sf001):
    examples = models.report_examples(Tables(spark, sf001))
    scored = models.symptom_report_classifier(spark, sf001)
    joined = scored.join(examples.select("patientssno", "vaccinationdate", "location", "label"),
                         ["patientssno", "vaccinationdate", "location"]).toPandas()
    assert len(joined) == scored.count() > 0
    train_rate = examples.filter(F.col("vaccinationdate") < F.lit("2022-03-01").cast("date")).agg(F.avg("label")).first()[0]
    p = joined.probability.clip(1e-15, 1 - 1e-15)
    y = joined.label
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    const = -(y * math.log(train_rate) + (1 - y) * math.log(1 - train_rate)).mean()
    assert loss <= const + 0.005
    assert abs(p.mean() - y.mean()) <= 0.02
