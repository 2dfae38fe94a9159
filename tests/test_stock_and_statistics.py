"""Stock by day, statistics cube, exposure chains and adjusted odds on small tables built by hand."""

# Every person, site, batch and report below is made up for these tests.

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import d, make_tables
from vaxtrail.plans import contacts, coverage, logistics, odds, stock


def test_stock_follows_transport_use_and_expiry(spark):
    batch = ("B1", 3, "V1", "M", d("2021-03-01"), d("2021-03-09"), "Far")
    other = ("B2", 5, "V1", "M", d("2021-03-08"), None, "B")
    leg = ("B1", "B", "A", d("2021-03-05"), d("2021-03-03"))
    t = make_tables(
        spark, vaccinebatch=[batch, other], transportationlog=[leg, leg], vaccinations=[(d("2021-03-06"), "C", "B1")],
        vaccinepatients=[(d("2021-03-06"), "C", "P1"), (d("2021-03-06"), "C", "P1"), (d("2021-03-06"), "C", None)],
    )
    got = sorted((str(r[0])[8:], *r[1:]) for r in stock.daily_stock_on_hand(spark, t, "2021-02-27", "2021-03-10").collect())
    assert got == [
        ("01", "A", "V1", 1, 3), ("02", "A", "V1", 1, 3),  # in transit on the 3rd and 4th
        ("05", "B", "V1", 1, 3), ("06", "B", "V1", 1, 1), ("07", "B", "V1", 1, 1),
        ("08", "B", "V1", 2, 6), ("09", "B", "V1", 2, 6), ("10", "B", "V1", 1, 5),
    ]


def test_cube_tells_unknown_values_from_subtotals(spark):
    t = make_tables(
        spark, vaccinepatients=[(d("2021-03-01"), "A", "P1"), (d("2021-03-20"), "A", "P1"), (d("2021-03-20"), "B", None)],
        patients=[("P1", "n", d("2001-03-10"), "F")],
    )
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in coverage.dose_statistics_cube(spark, t).collect()}
    assert rows["total", None, None, None, None] == (3, 1)
    # The person turns 20 between the doses.
    assert {k[4]: v for k, v in rows.items() if k[0] == "agegroup"} == {"10-20": (1, 1), "20-40": (1, 1), None: (1, 0)}
    assert rows["vaccineid", None, None, None, None] == (3, 1)
    assert len({k[0] for k in rows}) == 16


def test_exposure_passes_on_at_later_sessions_only(spark):
    sessions = ["2021-05-10", "2021-05-12", "2021-05-25", "2021-05-04"]
    t = make_tables(
        spark, staffmembers=[("S1", "n", None, None, "nurse", 1, "A")], shifts=[("A", "Monday", "S1")] * 2,  # 10 May is a Monday
        vaccinations=[(d(x), "A", "B1") for x in sessions] + [(d("2021-05-12"), "B", "B1")],
        vaccinepatients=[
            (d("2021-05-10"), "A", "P1"), (d("2021-05-12"), "B", "P1"), (d("2021-05-12"), "B", "P2"), (d("2021-05-12"), "A", "P3"),
            (d("2021-05-25"), "A", "P2"), (d("2021-05-04"), "A", "P1"), (d("2021-05-10"), "A", None),
        ],
    )
    got = {r["ssno"]: tuple(r)[1:] for r in contacts.exposure_chains(spark, t).collect()}
    assert got == {"P1": (False, d("2021-05-10"), d("2021-05-12"), 2), "P2": (False, d("2021-05-12"), d("2021-05-12"), 1)}
    assert contacts.exposure_chains(spark, t, worker="P1").count() == 0


def test_odds_of_two_products_match_the_plain_ratio():
    cells = pd.DataFrame(
        [("V1", "F", "20-40", 100, 30), ("V2", "F", "20-40", 80, 40), ("V3", "F", "20-40", 5, 5)], columns=[*odds.FACTORS, "people", "reporters"]
    )
    rows = {(r.factor, r.level): r for r in odds._odds(cells).itertuples()}
    ratio, error = (40 / 40) / (30 / 70), math.sqrt(1 / 40 + 1 / 40 + 1 / 30 + 1 / 70)
    v2 = rows["product", "V2"]
    assert (v2.odds_ratio, v2.low, v2.high) == pytest.approx((ratio, ratio * math.exp(-1.96 * error), ratio * math.exp(1.96 * error)))
    assert rows["product", "V1"].odds_ratio == 1 and math.isnan(rows["product", "V3"].odds_ratio)
    assert rows["gender", "F"].people == 185


def test_effects_solve_the_likelihood_equations():
    rng = np.random.default_rng(4)
    design = np.column_stack([np.ones(12), np.tile([0, 1], 6), np.repeat([0, 1, 0], 4), np.repeat([0, 0, 1], 4)])
    people = rng.integers(50, 500, 12)
    reporters = rng.binomial(people, 0.3)
    effects, errors = odds._fit(design, people, reporters)
    expected = people / (1 + np.exp(-design @ effects))
    # At the maximum, observed and expected reports agree for every level.
    assert design.T @ expected == pytest.approx(design.T @ reporters) and (errors > 0).all()


def test_every_factor_has_one_reference(spark, sf001):
    found = odds.adjusted_report_odds(spark, sf001).cache()
    assert found.where("odds_ratio = 1 AND low IS NULL AND high IS NULL").count() == 3
    assert found.where("low < odds_ratio AND odds_ratio < high").count() == found.count() - 3
    assert odds.adjusted_report_odds(spark, make_tables(spark)).count() == 0


def test_doses_of_unknown_patients_are_used_up(spark):
    t = make_tables(
        spark, vaccinebatch=[("B1", 5, "V1", "M", d("2021-03-01"), d("2021-04-01"), "A")], vaccinations=[(d("2021-03-06"), "A", "B1")],
        vaccinepatients=[(d("2021-03-06"), "A", "P1"), (d("2021-03-06"), "A", None)],
    )
    assert logistics.batch_remaining_doses(spark, t).select("used", "remaining").collect() == [(2, 3)]
    assert logistics.expired_unused_doses(spark, t).select("wasted").collect() == [(3,)]
