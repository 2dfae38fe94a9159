"""Scalar column expressions: flags, bands, labels and exact ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Age bands: left-closed edges and their labels.
AGE_EDGES = [0, 10, 20, 40, 60, 200]
AGE_LABELS = ["0-10", "10-20", "20-40", "40-60", "60+"]
# Output column names of the age bands in cross-tabs, in band order.
AGE_COLUMNS = ["age_0_10", "age_10_20", "age_20_40", "age_40_60", "age_60_plus"]

# Frequency labels and their lower thresholds, most frequent first.
FREQUENCY_LABELS = [("very common", "0.10"), ("common", "0.05")]
RARE_LABEL = "rare"
NO_LABEL = "-"


def case_indicator(condition: Column) -> Column:
    """1 when the condition holds, else 0 (also for null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def fill_null(col, default) -> Column:
    """Substitute a default for a missing value."""
    return F.coalesce(_col(col), F.lit(default))


def flag_to_boolean(col) -> Column:
    """A raw 1/0 flag as a boolean; any other value, and null, becomes null."""
    c = _col(col)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def bucketize(col, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label left-closed ranges ``[edges[i], edges[i+1])``; null outside them."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = _col(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def age_group(age) -> Column:
    """One of the five age bands, or null."""
    return bucketize(age, AGE_EDGES, AGE_LABELS)


def decimal_ratio(num, den, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal({18 + scale},{scale})")


def frequency_label(freq, inclusive: bool = True) -> Column:
    """``very common`` from 0.10, ``common`` from 0.05, ``rare`` above 0, else ``-``.

    The thresholds compare with the rounded decimal frequency.  With
    ``inclusive=False`` a value equal to a threshold falls one band lower.
    """
    f = _col(freq).cast("decimal(20,2)")
    expr = None
    for label, threshold in FREQUENCY_LABELS:
        t = F.lit(threshold).cast("decimal(20,2)")
        cond = (f >= t) if inclusive else (f > t)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(f > 0, F.lit(RARE_LABEL)).otherwise(F.lit(NO_LABEL))


def percent_label(pct) -> Column:
    """A percentage as text with at most two decimals and a ``%`` sign.

    The value is rounded to two decimals with ties to even on the binary
    double (``rint(x * 100) / 100``), then written in its shortest form with at
    least one digit after the point: ``3.12%``, ``50.0%``, ``33.33%``.
    The text is built from the integer number of hundredths, so it does not
    depend on the JVM's double printing.
    """
    cents = F.rint(_col(pct) * 100).cast("long")
    whole = F.floor(cents / 100).cast("long")
    frac = cents - whole * 100
    digits = (
        F.when(frac == 0, F.lit("0"))
        .when(frac % 10 == 0, (frac / 10).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.concat(whole.cast("string"), F.lit("."), digits, F.lit("%"))
