"""Statistical operators: spread, histograms and two-proportion z-tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxtrail.functions.stats import normal_two_sided_p


def mean_plus_stddev(df: DataFrame, col: str, k: float = 1.0) -> DataFrame:
    """One row: n, mean, sample standard deviation and ``mean + k * stddev``.

    The deviation (divisor n-1) is null for fewer than two values, and so is
    the sum.
    """
    return df.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
    ).withColumn("mean_plus_stddev", F.col("mean") + F.lit(k) * F.col("stddev"))


def group_histogram(df: DataFrame, group: str, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bin counts of ``col`` per group over ``[lo, hi]``, empty bins included.

    Bins are left-closed; a value equal to ``hi`` falls in the last bin and
    values outside ``[lo, hi]`` in none.  Output: group, bin_lo, bin_hi,
    count.  Empty bins come from an explicit pivot rather than a grid join.
    """
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    idx = F.when((x >= lo) & (x < hi), F.floor((x - lo) / width).cast("int")).when(x == hi, F.lit(bins - 1))
    binned = df.select(group, idx.alias("__bin"))
    wide = binned.groupBy(group).pivot("__bin", list(range(bins))).count()
    wide = wide.fillna(0, subset=[str(i) for i in range(bins)])
    long = wide.unpivot(group, [str(i) for i in range(bins)], "__bin", "count")
    b = F.col("__bin").cast("int")
    return long.select(
        group,
        (F.lit(lo) + b * F.lit(width)).cast("double").alias("bin_lo"),
        (F.lit(lo) + (b + 1) * F.lit(width)).cast("double").alias("bin_hi"),
        F.col("count").cast("long").alias("count"),
    )


def proportion_summary(df: DataFrame, group: str, outcome: str) -> DataFrame:
    """Per group: members ``n`` and ``successes``; the outcome must be 0 or 1.

    Rows with a null group are left out.  Any other outcome value fails the
    job, as the test is only defined on binary data.
    """
    o = F.col(outcome)
    checked = F.when(o.isin(0, 1), o).otherwise(
        F.raise_error(F.concat(F.lit("outcome must be 0 or 1, got "), o.cast("string")))
    )
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(checked).cast("long").alias("successes"))
    )


def z_test_columns(n_a, x_a, n_b, x_b) -> dict:
    """Pooled two-proportion z-test, no continuity correction, as column expressions."""
    rate_a = x_a / n_a
    rate_b = x_b / n_b
    pooled = (x_a + x_b) / (n_a + n_b)
    defined = (pooled > 0) & (pooled < 1)
    z = F.when(defined, (rate_a - rate_b) / F.sqrt(pooled * (1 - pooled) * (1.0 / n_a + 1.0 / n_b)))
    small = (x_a <= 5) | ((n_a - x_a) <= 5) | (x_b <= 5) | ((n_b - x_b) <= 5)
    return {
        "rate_a": rate_a.cast("double"),
        "rate_b": rate_b.cast("double"),
        "z": z.cast("double"),
        "p_value": normal_two_sided_p(z),
        "small_sample": small,
    }


def two_proportion_test(df: DataFrame, group: str, outcome: str, a: str, b: str) -> DataFrame:
    """Test whether the share of outcome 1 differs between groups ``a`` and ``b``.

    Both groups are summarised in one conditional aggregation (one row out),
    so no join is needed.  No row when either group is empty.
    """
    summary = proportion_summary(df.filter(F.col(group).isin(a, b)), group, outcome)
    g = F.col(group)
    pair = summary.agg(
        F.max(F.when(g == a, F.col("n"))).alias("n_a"),
        F.max(F.when(g == a, F.col("successes"))).alias("x_a"),
        F.max(F.when(g == b, F.col("n"))).alias("n_b"),
        F.max(F.when(g == b, F.col("successes"))).alias("x_b"),
    ).filter(F.col("n_a").isNotNull() & F.col("n_b").isNotNull())
    cols = z_test_columns(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    return pair.select(F.lit(a).alias("group_a"), F.lit(b).alias("group_b"), "n_a", "n_b", *[v.alias(k) for k, v in cols.items()])


def pairwise_proportion_tests(df: DataFrame, group: str, outcome: str, alpha: float = 0.05) -> DataFrame:
    """Two-proportion tests for every pair of groups ``a > b``, decided at ``alpha / pairs``.

    The groups are first reduced to one (n, successes) row each, so the pair
    join works on aggregates whose number is the number of groups.
    """
    # The group count rides on the per-group rows (one per group), so the
    # input is aggregated once and both sides of the pair join reuse it.
    summary = proportion_summary(df, group, outcome).withColumn(
        "__groups", F.count(F.lit(1)).over(Window.partitionBy())
    )
    left = summary.select(
        F.col(group).alias("group_a"), F.col("n").alias("n_a"), F.col("successes").alias("x_a"), "__groups"
    )
    right = summary.select(F.col(group).alias("group_b"), F.col("n").alias("n_b"), F.col("successes").alias("x_b"))
    # The pair join runs over one aggregated row per group: its output, the
    # pairs of groups, is what the test is about.
    pairs = left.join(right, F.col("group_a") > F.col("group_b"), "inner")
    cols = z_test_columns(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    tested = pairs.select("group_a", "group_b", "n_a", "n_b", "__groups", *[v.alias(k) for k, v in cols.items()])
    n_pairs = F.col("__groups") * (F.col("__groups") - 1) / 2
    return tested.withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha) / n_pairs)
    ).select(
        "group_a", "group_b", "n_a", "n_b", "rate_a", "rate_b", "z", "p_value", "significant", "small_sample"
    )


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per group, one row per quantile.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most ``n / accuracy``.
    """
    qs = list(quantiles)
    agg = df.groupBy(*group).agg(F.percentile_approx(col, qs, accuracy).alias("__q"))
    exploded = agg.select(*group, F.posexplode("__q").alias("__i", "value"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return exploded.select(*group, F.element_at(qarr, F.col("__i") + 1).alias("quantile"), "value")
