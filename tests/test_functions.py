"""Column functions and statistical operators against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import d
from vaxtrail.functions import (
    age_group,
    age_in_years,
    decimal_ratio,
    flag_to_boolean,
    frequency_label,
    percent_label,
    repair_date,
    repair_date_rule,
    shift_months,
    week_start,
    weekday_name,
)
from vaxtrail.operators.stats import (
    group_histogram,
    mean_plus_stddev,
    pairwise_proportion_tests,
    two_proportion_test,
)


def _one(spark, schema, values, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_repair_date_rules(spark):
    cases = [
        ("2021-02-10", d("2021-02-10"), "parsed"),
        ("2021-2-3", d("2021-02-03"), "parsed"),
        ("44237", d("2021-02-10"), "serial"),
        ("2021-02-29", d("2021-03-01"), "rolled"),
        ("2021-02-31", d("2021-03-01"), "rolled"),
        ("2021-04-31", d("2021-05-01"), "rolled"),
        ("2021-12-32", d("2022-01-01"), "rolled"),
        ("2021-13-05", d("2022-01-01"), "rolled"),
        ("2021-00-15", d("2021-01-01"), "rolled"),
        ("2020-02-29", d("2020-02-29"), "parsed"),
        ("hello", None, "invalid"),
        ("unknown", None, "invalid"),
        ("", None, "invalid"),
        (" 2021-02-10", None, "invalid"),
        ("4423", None, "invalid"),
        (None, None, "missing"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(repair_date("t").alias("d"), repair_date_rule("t").alias("r")).collect()
    for (text, want_date, want_rule), row in zip(cases, got):
        assert (row["d"], row["r"]) == (want_date, want_rule), text


def test_shift_months_clamps_to_month_end(spark):
    assert _one(spark, "x date", [d("2020-08-31")], shift_months(F.col("x"), 6)) == [d("2021-02-28")]


def test_age_on_leap_birthday(spark):
    df = spark.createDataFrame([(d("2000-02-29"), d("2021-02-28")), (d("2000-02-29"), d("2021-03-01"))], "b date, a date")
    assert [r[0] for r in df.select(age_in_years("b", "a")).collect()] == [20, 21]


def test_age_bands(spark):
    got = _one(spark, "x int", [-1, 0, 10, 59, 60, 200, None], age_group(F.col("x")))
    assert got == [None, "0-10", "10-20", "40-60", "60+", None, None]


def test_decimal_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (5, 1000), (1, 3)], "n long, m long")
    got = [r[0] for r in df.select(decimal_ratio("n", "m")).collect()]
    assert [None if g is None else float(g) for g in got] == [0.13, None, 0.01, 0.33]


def test_percent_label(spark):
    vals = [100 / 32, 50.0, 100 / 3, 100.0, 0.0, 12.5, 99.999, 0.005]
    got = _one(spark, "x double", vals, percent_label(F.col("x")))
    assert got == ["3.12%", "50.0%", "33.33%", "100.0%", "0.0%", "12.5%", "100.0%", "0.0%"]


def test_percent_label_matches_shortest_repr(spark):
    import numpy as np

    vals = [i / 997 * 100 for i in range(0, 998, 7)]
    got = _one(spark, "x double", vals, percent_label(F.col("x")))
    want = [repr(float(np.round(v, 2))) + "%" for v in vals]
    assert got == want


def test_frequency_labels(spark):
    df = spark.createDataFrame([(4, 1000), (5, 1000), (45, 1000), (95, 1000), (10, 100), (5, 100)], "n long, m long")
    freq = decimal_ratio("n", "m")
    got = [r[0] for r in df.select(frequency_label(freq)).collect()]
    assert got == ["-", "rare", "common", "very common", "very common", "common"]
    strict = [r[0] for r in df.select(frequency_label(freq, inclusive=False)).collect()]
    assert strict[-2:] == ["common", "rare"]


def test_flags_weekdays_and_weeks(spark):
    assert _one(spark, "x int", [1, 0, 2, None], flag_to_boolean(F.col("x"))) == [True, False, None, None]
    assert _one(spark, "x date", [d("2021-05-10"), d("2021-05-11")], weekday_name(F.col("x"))) == ["Monday", "Tuesday"]
    assert _one(spark, "x date", [d("2021-05-16"), d("2021-05-10")], week_start(F.col("x"))) == [d("2021-05-10")] * 2


def test_mean_plus_stddev(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "u double")
    row = mean_plus_stddev(df, "u").first()
    assert (row["mean"], row["stddev"], row["mean_plus_stddev"]) == (0.5, 0.5, 1.0)
    single = mean_plus_stddev(df.limit(1), "u").first()
    assert single["stddev"] is None and single["mean_plus_stddev"] is None


def test_histogram_folds_top_edge_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([("a", v) for v in (0.0, 0.0, 4.0, 4.5, 5.0)], "g string, x double")
    rows = group_histogram(df, "g", "x", -0.5, 4.5, 5).orderBy("bin_lo").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 2]
    assert (rows[0]["bin_lo"], rows[0]["bin_hi"]) == (-0.5, 0.5)


def _binary(group, successes, n):
    return [(group, 1)] * successes + [(group, 0)] * (n - successes)


@pytest.mark.parametrize(
    "a,b,z,p,small",
    [
        ((30, 100), (45, 100), -2.190890, 0.028460, False),
        ((2, 20), (8, 25), -1.763924, 0.077745, True),
        ((10, 50), (10, 50), 0.0, 1.0, False),
        ((0, 50), (0, 50), None, None, True),
    ],
)
def test_two_proportion_test(spark, a, b, z, p, small):
    rows = _binary("a", *a) + _binary("b", *b)
    df = spark.createDataFrame(rows, "g string, y int")
    r = two_proportion_test(df, "g", "y", "a", "b").first()
    if z is None:
        assert r["z"] is None and r["p_value"] is None
    else:
        assert math.isclose(r["z"], z, abs_tol=1e-6)
        assert math.isclose(r["p_value"], p, abs_tol=1e-6)
    assert r["small_sample"] is small


def test_pairwise_tests_are_symmetric_and_bonferroni(spark):
    rows = _binary("V01", 30, 100) + _binary("V02", 45, 100) + _binary("V03", 40, 100) + [(None, 1)]
    df = spark.createDataFrame(rows, "g string, y int")
    out = {(r["group_a"], r["group_b"]): r for r in pairwise_proportion_tests(df, "g", "y").collect()}
    assert set(out) == {("V02", "V01"), ("V03", "V01"), ("V03", "V02")}
    r = out[("V02", "V01")]
    assert math.isclose(r["z"], 2.190890, abs_tol=1e-6)
    assert r["significant"] is False  # p 0.028 is above 0.05 / 3


def test_non_binary_outcome_fails(spark):
    df = spark.createDataFrame([("a", 2), ("b", 0)], "g string, y int")
    with pytest.raises(Exception):
        pairwise_proportion_tests(df, "g", "y").collect()
