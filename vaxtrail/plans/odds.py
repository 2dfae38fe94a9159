"""Differences between products in reported symptoms, with age and gender allowed for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import age_in_years
from vaxtrail.functions.labels import age_group
from vaxtrail.plans.safety import single_dose_symptom_counts
from vaxtrail.sources.tables import tables_of

FACTORS = ["product", "gender", "agegroup"]
ODDS = "factor string, level string, people bigint, reporters bigint, odds_ratio double, low double, high double"


def _informative(cells: pd.DataFrame) -> pd.DataFrame:
    """Cells without the levels whose members all report or none do, which have no finite effect."""
    while True:
        keep = pd.Series(True, cells.index)
        for factor in FACTORS:
            sums = cells.groupby(factor)[["people", "reporters"]].transform("sum")
            keep &= (sums["reporters"] > 0) & (sums["reporters"] < sums["people"])
        if keep.all():
            return cells
        cells = cells[keep]


def _fit(design: np.ndarray, people: np.ndarray, reporters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood effects on the log odds, by Newton's method, and their standard errors."""
    effects = np.zeros(design.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-design @ effects))
        information = design.T @ (design * (people * chance * (1 - chance))[:, None])
        step = np.linalg.pinv(information) @ (design.T @ (reporters - people * chance))
        effects += step
        if np.abs(step).max() < 1e-12:
            break
    return effects, np.sqrt(np.diag(np.linalg.pinv(information)))


def _odds(cells: pd.DataFrame) -> pd.DataFrame:
    """One row per factor and level, from the counts of each combination of levels."""
    left = _informative(cells)
    columns, names = [np.ones(len(left))], [None]
    found: dict[tuple[str, str], tuple] = {}
    for factor in FACTORS if len(left) else []:
        sizes = left.groupby(factor)["people"].sum().sort_index().sort_values(ascending=False, kind="stable")
        found[factor, sizes.index[0]] = (1.0, None, None)
        for level in sizes.index[1:]:
            columns.append((left[factor] == level).to_numpy(float))
            names.append((factor, level))
    if len(left):
        effects, errors = _fit(np.stack(columns, 1), left["people"].to_numpy(float), left["reporters"].to_numpy(float))
        for name, effect, error in list(zip(names, effects, errors, strict=True))[1:]:
            found[name] = tuple(float(np.exp(effect + z * error)) for z in (0, -1.96, 1.96))
    rows = [
        (factor, level, int(n["people"]), int(n["reporters"]), *found.get((factor, level), (None, None, None)))
        for factor in FACTORS for level, n in cells.groupby(factor)[["people", "reporters"]].sum().iterrows()
    ]
    return pd.DataFrame(rows, columns=["factor", "level", "people", "reporters", "odds_ratio", "low", "high"])


def adjusted_report_odds(spark: SparkSession, source) -> DataFrame:
    """Odds ratios of reporting a symptom after a single dose, per product, gender and age group.

    The effects of all three are fitted together, so products given to
    different people can be compared.  Each factor's largest level is the
    reference, with ratio 1.  Levels whose members all report or none do are
    left out of the fit and have no ratio.  People are counted in Spark per
    combination of levels; only these counts, ten per product, meet in one
    task for the fit.  Output: factor, level, people, reporters, odds_ratio,
    low, high (95 % interval).
    """
    t = tables_of(spark, source)
    people = t.patients.where(F.col("gender").isin("F", "M")).select("ssno", "gender", "dateofbirth")
    members = single_dose_symptom_counts(spark, t).join(people, "ssno").select(
        F.col("vaccinetype1").alias("product"), "gender", age_group(age_in_years("dateofbirth", "date1")).alias("agegroup"), "count_"
    )
    cells = members.dropna(subset=FACTORS).groupBy(*FACTORS).agg(
        F.count("*").alias("people"), F.count_if(F.col("count_") > 0).alias("reporters")
    )
    return cells.groupBy().applyInPandas(_odds, ODDS)
