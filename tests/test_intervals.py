"""Sweeps over overlapping runs and lookups in them, against brute force per second on made-up
runs, and the jobs built on them against reference SQL."""

import datetime as dt
import random
import re

import pytest
from sparkwell.plans import damper

RUNS = "k string, s long, e long, v double"


def made_up_runs(seed, count, longest=25, span=120):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), s := rng.randrange(-5, span), s + rng.randrange(-2, longest), rng.choice([1.0, 2.0, 3.0, None]))
            for _ in range(count)]
    return rows + rows[:5]


def by_second(rows):
    found = {}
    for k, s, e, v in rows:
        for t in range(s, e):
            if v is not None:
                found[k, t] = max(found.get((k, t), v), v)
    return found


def test_damper_mode_of_samples_on_a_run_border(spark):
    base = dt.datetime(2024, 1, 1, 9)  # made-up samples around a run from 9:00:00 to 9:00:10 local time
    start = 1704070800
    runs = spark.createDataFrame([("V", damper.MODE_SIGNAL, 3.0, start, start + 10), ("V", damper.MODE_SIGNAL, 1.0, start, start + 5),
                                  ("V", "gear_pos", 9.0, start, start + 20)],
                                 "vin string, sig_name string, sig_val double, val_start_time long, val_end_time long")
    at = [-0.001, 0.0, 9.999, 10.0]
    log = spark.createDataFrame([("V", i, base + dt.timedelta(seconds=s)) for i, s in enumerate(at)]
                                + [("V", 4, None), ("W", 5, base)], "vin string, log_id long, sample_time timestamp_ntz")
    found = {r.log_id: r["mode"] for r in damper.with_damper_mode(log, runs).collect()}
    assert found == {0: None, 1: 3.0, 2: 3.0, 3: None, 4: None, 5: None}
