"""Distribution tails and special functions for test statistics.

Spark SQL has no ``erfc`` or ``lgamma``; the Commons Math library that ships with
Spark has both, reached through ``reflect``. These run on aggregated rows (a handful
per stratum), never on raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwell.functions.numeric import ColumnOrName, _col


def _erfc(x: Column) -> Column:
    return F.when(
        x.isNotNull() & ~F.isnan(x),
        F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                  x.cast("double")).cast("double"),
    )


def normal_two_sided_p(z: ColumnOrName) -> Column:
    """Two-sided standard-normal p-value ``P(|Z| >= |z|) = erfc(|z| / sqrt 2)``."""
    return _erfc(F.abs(_col(z)) / F.sqrt(F.lit(2.0)))


def chi2_upper_tail(x: ColumnOrName, df: int = 1) -> Column:
    """Upper tail ``P(X >= x)`` of a chi-square law with ``df`` degrees of freedom."""
    x = _col(x)
    if df == 1:
        return F.when(x <= 0, F.lit(1.0)).otherwise(_erfc(F.sqrt(x / F.lit(2.0))))
    q = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                  F.lit(float(df) / 2.0), (x / F.lit(2.0)).cast("double")).cast("double")
    return F.when(x <= 0, F.lit(1.0)).when(x.isNotNull(), q)


def log_gamma(x: ColumnOrName) -> Column:
    """Natural log of the gamma function, for log-factorials: ``ln n! = log_gamma(n + 1)``."""
    x = _col(x)
    return F.when(
        x.isNotNull(),
        F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("logGamma"),
                  x.cast("double")).cast("double"),
    )


def poisson_upper_tail(count: ColumnOrName, mean: ColumnOrName) -> Column:
    """``P(X >= count)`` of a Poisson law with the given mean; null where the mean is null."""
    count, mean = _col(count), _col(mean)
    tail = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaP"),
                     count.cast("double"), mean.cast("double")).cast("double")
    return F.when(mean.isNotNull(), F.when(count <= 0, 1.0).otherwise(tail))
