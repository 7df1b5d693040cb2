"""Formatting helpers for dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwell.functions.numeric import ColumnOrName, _col

# Trend arrows shown before a change: up (also for no change) and down.
TREND_UP = "🔺"
TREND_DOWN = "🔻"


def format_percent(fraction: ColumnOrName) -> Column:
    """A fraction as percent text with exactly two decimals: 0.3 -> '30.00%', -0.05 -> '-5.00%'.

    ``format_number`` rounds half to even on the double's exact value and adds thousands
    separators, which are removed again. Null stays null.
    """
    pct = F.format_number(_col(fraction) * F.lit(100.0), 2)
    return F.concat(F.regexp_replace(pct, ",", ""), F.lit("%"))


def trend_label(change: ColumnOrName) -> Column:
    """Arrow for the sign of ``change`` (zero counts as up) followed by its absolute percent."""
    change = _col(change)
    arrow = F.when(change >= 0, F.lit(TREND_UP)).when(change < 0, F.lit(TREND_DOWN))
    return F.concat(arrow, format_percent(F.abs(change)))
