"""Time helpers for zone-less local timestamps and epoch seconds.

Everything here is independent of ``spark.sql.session.timeZone``: local wall-clock
times are ``timestamp_ntz`` values and the zone is always an explicit argument.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwell.functions.numeric import ColumnOrName, _col

# Fleet data are recorded in China Standard Time, a fixed UTC+8 offset.
LOCAL_TZ = "+08:00"



def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")

_LOCAL_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"


def parse_local_timestamp(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; anything else gives null.

    One pattern test guards the shape, since a cast also reads other forms; an impossible date
    or time (such as February 30) gives null, not an error. The pattern lets a line break follow
    the text, so only the 19 characters of the time itself are cast.
    """
    c = _col(c)
    return F.when(c.rlike(_LOCAL_TS_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def iso_weekday(ts: ColumnOrName) -> Column:
    """Monday = 1 ... Sunday = 7 (``dayofweek`` would give Sunday = 1)."""
    return F.weekday(_col(ts)) + F.lit(1)


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Year, month, day of month, hour and ISO weekday of a local timestamp, by name."""
    ts = _col(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": iso_weekday(ts),
    }


def local_to_epoch(ts: ColumnOrName, tz: str = LOCAL_TZ) -> Column:
    """Epoch seconds of a zone-less local time in ``tz`` (a named zone or an offset)."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc_wall)


def epoch_to_local(epoch: ColumnOrName, tz: str = LOCAL_TZ) -> Column:
    """Zone-less local time in ``tz`` of epoch seconds, in whole seconds."""
    utc_wall = F.timestamp_add("SECOND", _col(epoch), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
