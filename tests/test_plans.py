"""Plan shape: no cartesian or nested-loop joins, date filters reach the scan, and the
signal expansion shuffles compact runs only."""

import contextlib
import datetime as dt
import io
import re

import pytest
from sparkwell.plans import  faults, trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(faults.fault_trend_daily(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in text


def test_columns_are_pruned_at_the_scan(spark, sf_dir):
    text = plan_text(trips.trip_speed_distribution(spark, sf_dir))
    scan = text[text.index("ReadSchema"):].splitlines()[0]
    assert "num_touchpad" not in scan and "vin" not in scan


def shuffles(df) -> list[str]:
    """Lines of the plan's tree down to each shuffle, from the result towards the scans."""
    return plan_text(df).split("\n\n")[0].split("Exchange")


def few_runs_and_many_faults(spark, down_t: int):
    """Five runs of ten seconds, and 400 faults that start with the first."""
    day = dt.date(1970, 1, 1)
    runs = spark.createDataFrame([("V", "a", 1.0 * i, 0, 50, 10 * i, 10 * i + 10, day) for i in range(5)],
                                 "vin string, sig_name string, sig_val double, arouse_time long, sleep_time long, "
                                 "val_start_time long, val_end_time long, dt date")
    faults = spark.createDataFrame([(i, "V", day, dt.datetime(1970, 1, 1, 8), down_t) for i in range(400)],
                                   "fault_id long, vin string, dt date, start_time timestamp_ntz, down_t long")
    return faults, runs
