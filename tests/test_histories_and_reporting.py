"""Histories, recalls, delays, deliveries and stored results on small tables built by hand."""

# Every person, site, batch and report below is made up for these tests.

from __future__ import annotations

import math
import tempfile

import pytest

from tests.helpers import d, make_tables
from vaxtrail.plans import histories, loading, repair, reporting
from vaxtrail.schema import TABLE_ORDER
from vaxtrail.sources.sinks import read_current

SITE, OTHER = "Site 1", "Site 2"
LIMITS = "vaccineid string, mininterval int, secondinterval int, transitdays int"
PRODUCTS = [("V1", "a", 2, -80, -60), ("V2", "b", 1, 2, 8), ("V3", "c", 2, 2, 8)]


def _batch(name, product, size=10):
    return (name, size, product, "M", d("2021-01-01"), d("2022-01-01"), SITE)


def _programme(spark, sessions, doses, **rows):
    """Tables in which batch B1 holds product V1 and so on; V3 has no limits."""
    people = sorted({p for *_, p in doses if p})
    t = make_tables(
        spark, vaccinetype=PRODUCTS, vaccinebatch=[_batch(f"B{i}", f"V{i}") for i in (1, 2, 3)], vaccinationstations=[(SITE, "a", "1"), (OTHER, "b", "2")],
        vaccinations=sessions, vaccinepatients=doses, patients=rows.pop("patients", [(p, "n", d("1990-01-01"), "F") for p in people]), **rows,
    )
    return t.with_frame("productlimits", spark.createDataFrame([("V1", 21, 42, 3), ("V2", 10, None, 0)], LIMITS))


def test_certificates_depend_on_the_last_dose_that_counted(spark):
    days = ["2021-03-01", "2021-03-15", "2021-03-25", "2021-05-01"]
    sessions = [(d(x), SITE, "B1") for x in days] + [(d("2021-03-01"), OTHER, "B2"), (d("2021-04-01"), OTHER, "B3")]
    doses = [(d(x), SITE, "P1") for x in days]  # 14 days: too soon; 24 days after the first: counts
    doses += [(d("2021-03-15"), SITE, "P2"), (d("2021-04-01"), OTHER, "P2"), (d("2021-03-01"), OTHER, "P3")]
    # One person with very many doses.
    doses += [(d("2021-03-01"), SITE, "P4")] * 500
    t = _programme(spark, sessions, doses, patients=[(f"P{i}", "n", d("1990-01-01"), "F") for i in range(1, 6)])
    got = {r["ssno"]: tuple(r)[1:] for r in histories.vaccination_certificates(spark, t).collect()}
    assert got == {
        "P1": (3, 1, d("2021-03-25"), d("2021-05-01"), None),
        "P2": (1, 1, None, d("2021-03-15"), d("2021-04-26")),  # the product without limits never counts
        "P3": (1, 0, d("2021-03-01"), d("2021-03-01"), None),
        "P4": (1, 0, None, d("2021-03-01"), d("2021-04-12")),
        "P5": (0, 0, None, None, None),
    }


def test_risk_days_are_merged_and_cut_to_the_period(spark):
    doses = [(d("2020-12-30"), SITE, "P1"), (d("2021-01-10"), SITE, "P1"), (d("2021-01-12"), OTHER, "P1"), (d("2021-01-29"), SITE, "P2")]
    reports = [("P1", "ache", "2021-01-15"), ("P1", "ache", "2021-1-15"), ("P1", "ache", "2021-01-25"), ("P2", "ache", "2021-01-02"), ("P9", "ache", "2021-01-02")]
    t = _programme(spark, [], doses, diagnosis=reports)
    row = histories.risk_window_rates(spark, t, "2021-01-01", "2021-01-31", 5).first()
    # P1: 1-4 January and 10-17 January; P2: 29-31 January.
    assert tuple(row)[:6] == ("ache", 2, 1, 12 + 3, 2, 62 - 15)
    assert math.isclose(row["rate_ratio"], (1 / 15) / (2 / 47))


def test_recall_adds_up_transit_until_each_session(spark):
    legs = [("B1", OTHER, SITE, d("2021-02-03"), d("2021-02-01"))] * 2 + [("B1", SITE, OTHER, d("2021-04-02"), d("2021-04-01")), ("B1", OTHER, SITE, d("2021-04-09"), d("2021-04-08"))]
    sessions = [(d("2021-03-01"), SITE, "B1"), (d("2021-04-10"), SITE, "B1"), (d("2021-05-01"), SITE, "B2"), (d("2021-04-20"), OTHER, "B3")]
    doses = [(d("2021-03-01"), SITE, "P1"), (d("2021-04-10"), SITE, "P1"), (d("2021-04-10"), SITE, "P2"), (d("2021-05-01"), SITE, "P2"), (d("2021-04-20"), OTHER, "P1")]
    t = _programme(spark, sessions, doses, transportationlog=legs)
    got = sorted((r["patientssno"], r["transit_days"], r["redosed"]) for r in histories.spoiled_batch_recall(spark, t).collect())
    assert got == [("P1", 4, False), ("P2", 4, True)]


def test_whereabouts_name_the_first_status_that_fits(spark):
    legs = [("B1", OTHER, SITE, d("2021-03-05"), d("2021-03-01")), ("B1", SITE, OTHER, d("2021-03-05"), d("2021-03-05")), ("B2", OTHER, SITE, d("2021-03-01"), d("2021-03-04"))]
    sessions = [(d(day), SITE, batch) for day, batch in [("2021-03-01", "B1"), ("2021-03-03", "B1"), ("2021-03-05", "B1"), ("2021-03-02", "B2"), ("2021-03-06", "B9")]]
    got = {(r["vaccinationdate"].day, r["batchid"]): (r["status"], r["last_site"]) for r in histories.session_batch_whereabouts(spark, _programme(spark, sessions, [], transportationlog=legs)).collect()}
    assert got == {
        (1, "B1"): ("no arrival", None), (3, "B1"): ("in transit", None), (5, "B1"): ("on site", SITE),
        (2, "B2"): ("elsewhere", OTHER), (6, "B9"): ("unknown batch", None),
    }


def test_batch_signals_use_the_exact_binomial_tail(spark):
    sessions = [(d("2021-03-01"), SITE, "B1"), (d("2021-03-02"), SITE, "B4")]
    doses = [(d("2021-03-01"), SITE, f"P{i}") for i in range(40)] + [(d("2021-03-02"), SITE, f"Q{i}") for i in range(10)]
    reports = [(f"Q{i}", "faint", "2021-03-05") for i in range(6)] * 2 + [("P1", "faint", "2021-03-22"), ("P2", "faint", "2021-03-23"), ("P3", "ache", "2021-03-02")]
    t = _programme(spark, sessions, doses, diagnosis=reports, symptoms=[("faint", 1), ("ache", 0)])
    t = t.with_frame("vaccinebatch", spark.createDataFrame([_batch("B1", "V1"), _batch("B4", "V1")], t.vaccinebatch.schema))
    got = {r["batchid"]: r for r in reporting.batch_reaction_signals(spark, t).collect()}
    for name, n, k in (("B1", 40, 1), ("B4", 10, 6)):
        tail = sum(math.comb(n, i) * (7 / 50) ** i * (43 / 50) ** (n - i) for i in range(k, n + 1))
        assert (got[name]["doses"], got[name]["reacted"]) == (n, k)
        assert math.isclose(got[name]["p_value"], tail, rel_tol=1e-9) and got[name]["flagged"] == (tail < 0.025)


def test_a_delivery_releases_and_withdraws_rows(spark):
    first = make_tables(
        spark, vaccinationstations=[(SITE, "a", "1"), (OTHER, "b", "2")], staffmembers=[("W", "w", d("1990-01-01"), "1", "nurse", 1, SITE)],
        shifts=[(SITE, "Monday", "W")], vaccinepatients=[(d("2021-03-01"), SITE, "P1")], diagnosis=[("P1", "ache", "2021-03-02")],
    )
    second = make_tables(
        spark, patients=[("P1", "p", d("1990-01-01"), "F")], shifts=[(OTHER, "Monday", "W"), (SITE, "Monday", "W")], diagnosis=[("P1", "ache", "2021-03-02")],
    )
    whole = make_tables(spark)
    for name in TABLE_ORDER:
        whole._frames[name] = first[name].union(second[name])
    root = tempfile.mkdtemp(prefix="vaxtrail-deliveries-")
    got = {(r["delivery"], r["table_name"]): (r["loaded"], r["rejected"]) for r in loading.load_deliveries(spark, [first, second], root).collect()}
    assert got[1, "vaccinepatients"] == (0, 1) and got[2, "vaccinepatients"] == (1, 0)
    assert got[1, "shifts"] == (1, 0) and got[2, "shifts"] == (0, 2)
    assert got[2, "diagnosis"] == (2, 0)
    full = {(2, r["table_name"]): (r["loaded"], r["rejected"]) for r in loading.load_vaccine_tables(spark, whole, tempfile.mkdtemp()).collect()}
    assert {k: v for k, v in got.items() if k[0] == 2} == full
    # A complete delivery is not taken in again.
    assert loading.load_delivery(spark, second, root, "2") == loading.published_run(spark, root)


def test_a_stopped_delivery_is_taken_in_again(spark, monkeypatch):
    people = [make_tables(spark, patients=[(f"P{i}", "p", d("1990-01-01"), "F")]) for i in range(2)]
    root = tempfile.mkdtemp(prefix="vaxtrail-deliveries-")
    before = loading.load_delivery(spark, people[0], root, "1")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(loading, "_clustered", stop)
        with pytest.raises(RuntimeError):
            loading.load_delivery(spark, people[1], root, "2")
    assert loading.published_run(spark, root) == before
    run = loading.load_delivery(spark, people[1], root, "2")
    assert sorted(r["ssno"] for r in spark.read.parquet(f"{run}/patients").collect()) == ["P0", "P1"]


def test_the_report_sees_published_rows_only(spark):
    sessions = [(d("2021-03-01"), SITE, "B1")]
    doses = [(d("2021-03-01"), SITE, "P1"), (d("2021-03-01"), SITE, "P2"), (d("2021-03-01"), SITE, "P9")]
    reports = [("P1", "faint", "2021-02-28"), ("P1", "ache", "2021-03-01"), ("P2", "faint", "2021-03-04"), ("P9", "faint", "2021-03-04")]
    t = _programme(
        spark, sessions, doses, diagnosis=reports, symptoms=[("faint", 1), ("ache", 0)], manufacturer=[("M", "FI", "1", "V1"), ("M2", "FI", "1", "V2")],
        patients=[("P1", "p", d("1990-01-01"), "F"), ("P2", "p", d("1990-01-01"), "F")],
    )
    root = tempfile.mkdtemp(prefix="vaxtrail-report-")
    got = {r["vaccineid"]: tuple(r)[1:] for r in reporting.programme_report(spark, t, root).collect()}
    assert got == {"V1": (10, 2, 2, 2, 1), "V2": (10, 0, 0, 0, 0), "V3": (10, 0, 0, 0, 0)}
    stored = {name: read_current(spark, f"{root}/derived/{name}").count() for name in ("patient_dose_history", "patient_symptoms", "course_completion")}
    assert stored == {"patient_dose_history": 2, "patient_symptoms": 4, "course_completion": 2}


def test_the_scorecard_reads_stored_dose_facts(spark):
    t = _programme(
        spark, [(d("2021-03-01"), SITE, "B1")], [(d("2021-03-01"), SITE, "P1")], symptoms=[("faint", 1)],
        manufacturer=[("M", "FI", "1", "V1")], patients=[("P1", "p", d("1990-01-01"), "F")],
    )
    files = reporting.programme_report(spark, t, tempfile.mkdtemp(prefix="vaxtrail-report-")).inputFiles()
    assert any("/derived/dose_facts/" in f for f in files)
    assert not any("/vaccinepatients/" in f or "/vaccinations/" in f for f in files)


def test_stored_results_give_what_the_analyses_give(spark, sf0001):
    """Stored histories and reports of the same rows lead to the same cohort and counts."""
    from vaxtrail.plans import coverage, safety
    from vaxtrail.sources.tables import Tables

    t = Tables(spark, sf0001)
    stored = t.with_frame("patient_dose_history", coverage.patient_dose_history(spark, t, target=tempfile.mkdtemp()))
    stored = stored.with_frame("patient_symptoms", safety.patient_symptoms(spark, t, target=tempfile.mkdtemp()))
    for analysis in (safety.top_symptoms_by_gender, safety.symptom_count_histogram, safety.single_dose_cohort_sizes):
        assert sorted(map(tuple, analysis(spark, stored).collect()), key=str) == sorted(map(tuple, analysis(spark, t).collect()), key=str)


def test_repaired_references_fit_one_parent(spark):
    sites = [("Ähtäri 1", "a", "1"), ("Town", "b", "2"), ("TOWN", "c", "3")]
    doses = [(d("2021-03-01"), "ähtäri 1 ", "P1")] * 2 + [(d("2021-03-01"), " town", "P1"), (d("2021-03-01"), "Ahtari 1", "P1"), (d("2021-03-01"), "Town", "P1")]
    t = make_tables(spark, vaccinationstations=sites, vaccinepatients=doses, patients=[("P1", "p", None, "F")])
    root = tempfile.mkdtemp(prefix="vaxtrail-repair-")
    got = {r["child"]: tuple(r)[2:] for r in repair.repair_references(spark, t, root).collect()}
    assert len(got) == 16 and got["vaccinepatients.location"] == (4, 2, 1, 1) and got["shifts.station"] == (0, 0, 0, 0)
    again = {name: read_current(spark, f"{root}/{name}") for name in TABLE_ORDER}
    assert sorted(r["location"] for r in again["vaccinepatients"].collect()) == [" town", "Ahtari 1", "Town", "Ähtäri 1", "Ähtäri 1"]
    from vaxtrail.sources.tables import Tables

    more = repair.repair_references(spark, Tables.from_frames(spark, again), tempfile.mkdtemp()).collect()
    assert sum(r["repaired_rows"] for r in more) == 0
