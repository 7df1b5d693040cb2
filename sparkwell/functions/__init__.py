"""Column -> Column helpers. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation; none of them is a Python UDF."""

from sparkwell.functions.numeric import round_even, speed_kmh, to_number
from sparkwell.functions.text import format_percent, trend_label
from sparkwell.functions.timecols import (
    calendar_parts,
    epoch_to_local,
    iso_weekday,
    local_to_epoch,
    parse_local_timestamp,
)
from sparkwell.functions.tails import chi2_upper_tail, log_gamma, normal_two_sided_p, poisson_upper_tail

__all__ = [
    "round_even", "speed_kmh", "to_number",
    "format_percent", "trend_label",
    "calendar_parts", "epoch_to_local", "iso_weekday", "local_to_epoch",
    "parse_local_timestamp",
    "chi2_upper_tail", "log_gamma", "normal_two_sided_p", "poisson_upper_tail",
]
