"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals (negative digits round to tens, hundreds...).

    Scales first, then rounds with ``rint``, as NumPy does; Spark's ``bround`` works on
    the exact decimal value instead and disagrees on ties such as 0.575 -> 0.57.
    """
    c = _col(c)
    if digits >= 0:
        scale = float(10 ** digits)
        return F.rint(c * scale) / scale
    scale = float(10 ** (-digits))
    return F.rint(c / scale) * scale



def speed_kmh(distance_km: ColumnOrName = "distance_km",
              duration_s: ColumnOrName = "duration_s") -> Column:
    """Average speed in km/h: ``distance / (seconds / 3600)``; null for a zero or null duration."""
    return F.try_divide(_col(distance_km), _col(duration_s) / F.lit(3600.0))


# A plain decimal number as typed in a form: digits with at most one decimal point.
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"


def to_number(c: ColumnOrName) -> Column:
    """Text to double when it is a plain decimal number, else null.

    The pattern guard matters: ``try_cast`` alone would read ``12D`` or ``12f`` as 12.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))
