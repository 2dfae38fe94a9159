"""Statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complementary error function of the Apache Commons Math library that ships
# with Spark; called through ``reflect`` so it runs on the executors' JVM.
_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def erfc(x: Column) -> Column:
    """Complementary error function; null for null input."""
    return F.when(
        x.isNotNull(),
        F.reflect(F.lit(_ERF_CLASS), F.lit("erfc"), x.cast("double")).cast("double"),
    )


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided tail probability ``2 * P(Z <= -|z|)`` of a standard normal."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
