"""Hand-built tables for the semantic corner cases of the analyses."""

# Every person, site, batch and report below is made up for these tests.

from __future__ import annotations

import pytest

from tests.helpers import d, make_tables
from vaxtrail.plans import contacts, coverage, logistics, safety

PRODUCTS = [("V01", "A", 2, -80, -60), ("V02", "B", 2, -25, -15), ("V03", "C", 1, 2, 8)]
SITE = "Site 1"
STATION = [(SITE, "Road 1, 00100 TOWN", "+358 1")]


def test_symptom_frequency_matches_dates_by_default_and_site_in_site_mode(spark):
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS[:2],
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE),
                      ("B2", 10, "V02", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1"), (d("2021-05-02"), SITE, "B2")],
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-05-02"), SITE, "B")],
        patients=[("A", "a", d("1990-01-01"), "F"), ("B", "b", d("1990-01-01"), "M")],
        diagnosis=[("A", "fever", "2021-05-03")],
    )
    default = [(r["id"], r["symptom"], r["count"], float(r["frequency"])) for r in safety.symptom_frequency(spark, t).collect()]
    assert default == [("V01", "fever", 1, 1.0)]
    site = sorted((r["id"], float(r["frequency"])) for r in safety.symptom_frequency_site_mode(spark, t).collect())
    assert site == [("V01", 0.5), ("V02", 0.5)]

    unused = make_tables(
        spark,
        vaccinetype=PRODUCTS[:2],
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE),
                      ("B2", 10, "V02", "M1", d("2021-01-01"), d("2022-01-01"), SITE),
                      ("B3", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1"), (d("2021-05-02"), SITE, "B2")],
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-05-02"), SITE, "B")],
        diagnosis=[("A", "fever", "2021-05-03")],
    )
    site = {r["id"]: float(r["frequency"]) for r in safety.symptom_frequency_site_mode(spark, unused).collect()}
    assert site["V01"] == 0.33


def test_course_completion_groups_by_course_length(spark):
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE),
                      ("B3", 10, "V03", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1"), (d("2021-05-02"), SITE, "B3")],
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-05-02"), SITE, "A")],
        patients=[("A", "a", d("1990-01-01"), "F"), ("Z", "z", d("1990-01-01"), "M")],
    )
    rows = sorted((r["ssno"], r["doses"], r["vaccinationstatus"]) for r in coverage.course_completion(spark, t).collect())
    assert rows == [("A", 1, 1), ("A", 2, 0), ("Z", None, 0)]


def test_batch_locations_keep_ties_and_skip_unmoved(spark):
    t = make_tables(
        spark,
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), "X"),
                      ("B2", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), "X")],
        transportationlog=[("B1", "X", "Y", d("2021-02-01"), d("2021-01-30")),
                           ("B1", "Z", "Y", d("2021-02-01"), d("2021-01-31")),
                           ("B1", "W", "Y", d("2021-01-05"), d("2021-01-04"))],
    )
    rows = sorted(tuple(r) for r in logistics.batch_locations(spark, t).collect())
    assert rows == [("B1", "X", "X"), ("B1", "X", "Z")]


def test_staff_on_duty_derives_weekday_from_date(spark):
    t = make_tables(
        spark,
        staffmembers=[("A", "a", d("1980-01-01"), "1", "nurse", 1, SITE), ("B", "b", d("1980-01-01"), "2", "nurse", 2, SITE)],
        shifts=[(SITE, "Monday", "A"), (SITE, "Tuesday", "B"), (SITE, "Tuesday", "B")],
        vaccinations=[(d("2021-05-11"), SITE, "B1")],
    )
    rows = [tuple(r) for r in logistics.staff_on_duty(spark, t, "2021-05-11").collect()]
    assert rows == [("B", "b", "2", "nurse", None)] * 2


def test_critical_reports_repeat_and_doses_multiply(spark):
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        symptoms=[("shock", 1), ("fever", 0)],
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1"), (d("2021-06-01"), SITE, "B1")],
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-06-01"), SITE, "A")],
        diagnosis=[("A", "shock", "2021-05-20"), ("A", "shock", "2021-05-21"), ("A", "shock", "2021-05-10"),
                   ("A", "fever", "2021-05-20")],
    )
    assert safety.critical_patients(spark, t).count() == 2
    assert safety.critical_patient_doses(spark, t).count() == 4


def test_cumulative_counts_person_days(spark):
    t = make_tables(
        spark,
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-05-02"), SITE, "A"), (d("2021-05-01"), SITE, "B"),
                         (d("2021-05-01"), SITE, None)],
    )
    rows = sorted(tuple(r) for r in coverage.cumulative_vaccinations(spark, t).collect())
    assert rows == [
        ("all", d("2021-05-01"), 2, 2), ("all", d("2021-05-02"), 1, 3),
        ("two_dose", d("2021-05-01"), 1, 1), ("two_dose", d("2021-05-02"), 1, 2),
    ]


def test_patient_contacts_window_is_inclusive(spark):
    t = make_tables(
        spark,
        staffmembers=[("W", "w", d("1980-01-01"), "1", "nurse", 1, SITE)],
        vaccinations=[(d("2021-05-04"), SITE, "B1"), (d("2021-05-05"), SITE, "B1"), (d("2021-05-15"), SITE, "B1")],
        vaccinepatients=[(d("2021-05-04"), SITE, "P1"), (d("2021-05-05"), SITE, "P2"), (d("2021-05-15"), SITE, "P3")],
        patients=[("P1", "p1", d("1990-01-01"), "F"), ("P2", "p2", d("1990-01-01"), "F"), ("P3", "p3", d("1990-01-01"), "F")],
    )
    rows = sorted(r["patientssno"] for r in contacts.patient_contacts(spark, t, "W").collect())
    assert rows == ["P2", "P3"]
    assert contacts.patient_contacts(spark, t, "nobody").count() == 0


def test_dose_history_fails_on_a_third_dose_unless_ignored(spark):
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1")],
        vaccinepatients=[(d("2021-05-01"), SITE, "A"), (d("2021-05-02"), SITE, "A"), (d("2021-05-02"), "Other", "A"),
                         (d("2021-05-01"), SITE, "A")],
        patients=[("A", "a", d("1990-01-01"), "F"), ("Z", "z", None, None)],
    )
    with pytest.raises(Exception):
        coverage.patient_dose_history_frame(t, "error").collect()
    rows = {r["ssno"]: tuple(r) for r in coverage.patient_dose_history_frame(t, "ignore").collect()}
    assert rows["A"] == ("A", d("2021-05-01"), "V01", d("2021-05-02"), None)
    assert rows["Z"] == ("Z", None, None, None, None)
    assert coverage.patient_dose_counts(spark, t).filter("ssno = 'A'").first()["vaccinationstatus"] == 3


def test_top_symptoms_break_ties_by_name(spark):
    t = make_tables(
        spark,
        patients=[("A", "a", d("1990-01-01"), "F")],
        diagnosis=[("A", s, "2021-05-01") for s in ("d", "c", "b", "a")],
    )
    rows = [(r["symptom"], r["rank"]) for r in safety.top_symptoms_by_gender(spark, t).orderBy("rank").collect()]
    assert rows == [("a", 1), ("b", 2), ("c", 3)]


def test_empty_age_band_is_a_zero_column(spark):
    t = make_tables(spark, patients=[("A", "a", d("2015-01-01"), "F"), ("B", "b", d("1990-01-01"), "M")])
    row = coverage.coverage_by_age(spark, t).first()
    assert row["age_60_plus"] == 0.0 and row["age_0_10"] == 100.0
    text = coverage.coverage_by_age_text(spark, t).first()
    assert text["age_60_plus"] == "0.0%" and text["age_20_40"] == "100.0%"


def test_reserve_estimate(spark):
    t = make_tables(
        spark,
        vaccinebatch=[("B1", 2, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1"), (d("2021-05-02"), SITE, "B1"), (d("2021-05-03"), SITE, "B1")],
        vaccinepatients=[(d("2021-05-02"), SITE, "A"), (d("2021-05-03"), SITE, "A"), (d("2021-05-03"), SITE, "B")],
    )
    row = logistics.reserve_estimate(spark, t).first()
    assert (row["sessions"], row["mean_use"], row["stddev_use"], row["reserve_percent"]) == (3, 0.5, 0.5, 100.0)


def test_site_without_batches_has_null_stock(spark):
    t = make_tables(
        spark,
        vaccinationstations=STATION + [("Empty", "Road 2", "+358 2")],
        vaccinebatch=[("B1", 5, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE),
                      ("B2", 7, "V02", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
    )
    stock = {r["name"]: r["totalnoofvaccines"] for r in logistics.stock_by_station(spark, t).collect()}
    assert stock == {SITE: 12, "Empty": None}
    typed = sorted((r["name"], r["vaccineid"], r["noofvaccines"]) for r in logistics.stock_by_station_type(spark, t).collect())
    assert ("Empty", None, None) in typed and (SITE, "V01", 5) in typed


def test_dose_without_session_keeps_date_but_no_product(spark):
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        vaccinepatients=[(d("2021-05-01"), SITE, "A")],
        patients=[("A", "a", d("1990-01-01"), "F")],
    )
    row = coverage.patient_dose_history_frame(t, "error").first()
    assert (row["date1"], row["vaccinetype1"]) == (d("2021-05-01"), None)
    assert logistics.doses_without_session(spark, t).count() == 1


def test_row_ordinal_does_not_depend_on_layout(spark):
    df = spark.createDataFrame([(k,) for k in "qwertyuiopasdfghjklzxcvbnm"], "ssno string").repartition(5)
    t = make_tables(spark)
    t._frames["patients"] = df.selectExpr("ssno", "ssno AS name", "CAST(NULL AS DATE) AS dateofbirth", "'F' AS gender")
    rows = sorted((r["ssno"], r["index"]) for r in coverage.row_ordinal_index(spark, t).collect())
    assert rows == [(k, i) for i, k in enumerate(sorted("qwertyuiopasdfghjklzxcvbnm"))]


def test_first_n_events_orders_by_date_then_site(spark):
    from vaxtrail.operators.windows import first_n_events

    ev = spark.createDataFrame(
        [("A", d("2021-05-02"), "b", "V2"), ("A", d("2021-05-01"), "z", "V1"), ("A", d("2021-05-02"), "a", "V3"),
         ("B", d("2021-05-09"), "x", None)],
        "k string, day date, site string, product string",
    )
    rows = {r["k"]: r for r in first_n_events(ev, "k", ["day", "site"], ["product"], n=3).collect()}
    assert [rows["A"][f"e{i}"]["product"] for i in (1, 2, 3)] == ["V1", "V3", "V2"]
    assert rows["B"]["count"] == 1 and rows["B"]["e2"] is None and rows["B"]["e3"] is None
    with pytest.raises(Exception):
        first_n_events(ev, "k", ["day", "site"], ["product"], n=2).collect()


def test_approx_distinct_on_small_rows_with_nulls_and_repeats(spark):
    from vaxtrail.plans import approx

    doses = [(d("2021-05-01"), SITE, f"P{i}") for i in range(50)]
    doses += doses[:10] + [(d("2021-05-02"), SITE, None), (d("2021-05-02"), "Other", None)]
    t = make_tables(spark, vaccinepatients=doses)
    got = {r["location"]: r["patients_estimate"] for r in approx.approx_distinct_patients_by_station(spark, t).collect()}
    assert got == {SITE: 50.0, "Other": 0.0}


def test_approx_age_quartiles_on_small_rows(spark):
    from vaxtrail.plans import approx

    people = [(f"P{i}", "p", d(f"{2021 - 10 * (i + 1)}-01-01"), "F") for i in range(8)]  # ages 10, 20, ... 80
    people.append(("PX", "x", None, "M"))  # no birth date: left out
    doses = [(d("2021-05-01"), SITE, p[0]) for p in people] + [(d("2021-05-01"), SITE, "P0")]
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), SITE)],
        vaccinations=[(d("2021-05-01"), SITE, "B1")],
        vaccinepatients=doses,
        patients=people,
    )
    got = {r["quantile"]: r["age"] for r in approx.approx_age_quantiles(spark, t).collect()}
    assert got == {0.25: 20, 0.5: 40, 0.75: 60}


def test_forecast_repeats_a_steady_weekly_pattern(spark):
    import datetime as dt

    from vaxtrail.plans import models

    start = d("2022-06-05")  # a Sunday
    mondays = [start - dt.timedelta(days=6 + 7 * w) for w in range(20)]
    doses = [(m, SITE, f"P{w}-{i}") for w, m in enumerate(mondays) for i in range(5)]
    doses += [(d("2022-06-06"), SITE, "future")]  # after the start: never used for training
    t = make_tables(spark, vaccinations=[(m, SITE, "B1") for m in mondays], vaccinepatients=doses)
    rows = models.attendance_forecast(spark, t).collect()
    assert len(rows) == 28
    for r in rows:
        assert r["forecast"] == (5.0 if r["date"].weekday() == 0 else 0.0), r


def test_forecast_knows_sites_that_paused_for_months(spark):
    """Doses of long ago still count: the mean over all weeks is the best profile here."""
    import datetime as dt

    from vaxtrail.plans import models

    start = d("2022-06-05")
    days = [start - dt.timedelta(days=6 + 7 * w) for w in (3, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39)]
    t = make_tables(spark, vaccinations=[(x, SITE, "B1") for x in days],
                    vaccinepatients=[(x, SITE, f"P{i}") for x in days for i in range(4)])
    counts = spark.createDataFrame([(SITE, x, 4) for x in days], "location string, date date, n long")
    first = spark.createDataFrame([(SITE, min(days))], "location string, first_session date")
    mean = models._long_run_means(counts, first, models.F.lit(start)).collect()
    assert [(r["location"], r["dow"], r["mean_all"]) for r in mean] == [(SITE, 2, 44 / 40)]
    assert len(models.attendance_forecast(spark, t).collect()) == 28


def test_exposure_counts_a_person_once_a_day(spark):
    day, other = d("2021-05-03"), "Site 2"  # a Monday
    t = make_tables(
        spark,
        staffmembers=[(w, w, d("1980-01-01"), "1", "nurse", 1, SITE) for w in ("W1", "W2", "W3")],
        shifts=[(SITE, "Monday", "W1"), (other, "Monday", "W1"), (SITE, "Monday", "W2"), ("Site 3", "Monday", "W3")],
        vaccinations=[(day, SITE, "B1"), (day, other, "B2"), (day, "Site 3", "B3")],
        vaccinepatients=[(day, SITE, "A"), (day, SITE, "A"), (day, SITE, "B"), (day, other, "A"), (day, other, "C"), (day, SITE, None)],
    )
    got = sorted((r["ssno"], r["sessions"], r["patients"]) for r in logistics.staff_exposure_by_day(spark, t).collect())
    assert got == [("W1", 2, 3), ("W2", 1, 2), ("W3", 1, 0)]


def test_classifier_learns_a_product_effect(spark):
    import datetime as dt

    from vaxtrail.plans import models

    sessions, doses, people, reports = [], [], [], []
    days = [d("2021-06-01") + dt.timedelta(days=3 * i) for i in range(120)]  # to 2022-05-24
    for i, day in enumerate(days):
        batch = "B1" if i % 2 == 0 else "B2"
        sessions.append((day, SITE, batch))
        for j in range(4):
            p = f"P{i:03d}{j}"
            people.append((p, "p", d("1980-01-01"), "F" if j % 2 else "M"))
            doses.append((day, SITE, p))
            if batch == "B1":  # every dose of the first product is followed by a report
                reports.append((p, "fever", (day + dt.timedelta(days=2)).isoformat()))
    t = make_tables(
        spark,
        vaccinetype=PRODUCTS,
        vaccinebatch=[("B1", 10, "V01", "M1", d("2021-01-01"), d("2023-01-01"), SITE),
                      ("B2", 10, "V02", "M1", d("2021-01-01"), d("2023-01-01"), SITE)],
        vaccinations=sessions,
        vaccinepatients=doses,
        patients=people,
        diagnosis=reports,
    )
    with_history = models.CATEGORICAL + models.HISTORY_FEATURES
    assert models.symptom_report_classifier(spark, t, features=with_history).count() > 0
    scored = models.symptom_report_classifier(spark, t).collect()
    assert scored and all(0.0 <= r["probability"] <= 1.0 for r in scored)
    batch_of = {s[0]: s[2] for s in sessions}
    high = [r["probability"] for r in scored if batch_of[r["vaccinationdate"]] == "B1"]
    low = [r["probability"] for r in scored if batch_of[r["vaccinationdate"]] == "B2"]
    assert min(high) > 0.8 and max(low) < 0.2
