"""Streaming jobs read a table alike whether it is one file or a folder of part files."""

import numpy as np
import pytest

from sparkwell.functions.timecols import parse_local_timestamp
from sparkwell.plans import association
from sparkwell.sources.files import export_csv
from sparkwell.streaming import cycles, faults, signals, trips
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("table, job", [
    ("trips", trips.trip_stream_ingest),
    ("cycles", cycles.cycle_merge),
    ("faults", faults.fault_stream_daily_counts),
    ("faults", faults.fault_vehicle_day_upsert),
    ("signals", signals.signal_stream_flatten),
])
def test_folder_of_parts_equals_single_file(spark, sf_dir, tmp_path, table, job):
    small = sf_dir.replace("sf0.01", "sf0.001")
    spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    expected = job(spark, small).collect()
    assert expected
    assert_same_rows(job(spark, str(tmp_path)).collect(), expected)


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 12:00:59",), ("2024-01-01 12:00:60",)], "t string")
    assert [r[0] is None for r in rows.select(parse_local_timestamp("t")).collect()] == [False, True]


def test_only_whole_local_times_are_read(spark):
    whole = {"2024-02-29 23:59:59": "2024-02-29 23:59:59", "0000-01-01 00:00:00": "0000-01-01 00:00:00",
             "2024-03-10 02:30:15\n": "2024-03-10 02:30:15", "2024-03-10 02:30:15\u2028": "2024-03-10 02:30:15"}
    others = [None, "", "2023-02-29 10:00:00", "2024-13-01 10:00:00", "2024-03-10 24:00:00", "2024-03-10", "2024-3-10 2:30:15",
              "2024-03-10T02:30:15", "2024-03-10 02:30:15Z", "2024-03-10 02:30:15.5", " 2024-03-10 02:30:15", "2024-03-10 02:30:15 "]
    rows = spark.createDataFrame([(t,) for t in [*whole, *others]], "t string")
    time = parse_local_timestamp("t")
    found = rows.select("t", time.cast("string").alias("time")).collect()
    assert {r.t: r.time for r in found} == whole | dict.fromkeys(others)
    assert str(time).count("substring") == 1  # the text is read once, not field by field


def test_csv_keeps_fractions_of_a_second(spark, tmp_path):
    rows = spark.sql("SELECT 0 AS row_index, timestamp_ntz'2024-01-01 12:00:00.25' AS a, timestamp_ntz'2024-01-01 12:00:00' AS b")
    export_csv(rows, f"{tmp_path}/out")
    assert spark.read.text(f"{tmp_path}/out").collect()[-1][0] == "0,2024-01-01 12:00:00.25,2024-01-01 12:00:00"


def test_models_of_an_empty_cohort(spark):
    cells = spark.createDataFrame([(a, b, 0) for a in ("No", "Yes") for b in ("No", "Yes")], "cln string, can string, y long")
    assert [r.fitted for r in association.deviance_residuals(cells).collect()] == [0.0] * 8
    assert association.model_summary(cells).count() == 2
    assert association.drop_terms(cells).count() == 2
    assert association.lr_test(cells).count() == 1


@pytest.mark.parametrize("keep", ["sex = 'M'", "pt_group_ted = 'NC' OR cancer != 'incident'", "cancer != 'incident'"])
def test_regression_without_an_estimate_is_null(spark, keep):
    rng = np.random.default_rng(5)
    rows = [(("M", "F")[int(rng.integers(2))], ("C", "NC")[int(rng.integers(2))], int(rng.integers(40, 80)),
             float(rng.integers(1, 100)), ("incident", "none")[int(rng.integers(2))]) for _ in range(400)]
    cohort = spark.createDataFrame(rows, "sex string, pt_group_ted string, age_baseline long, months_followup double, cancer string")
    assert all(r.estimate is not None for r in association.person_time_regression(cohort).collect())
    fit = association.person_time_regression(cohort.where(keep)).collect()
    assert len(fit) == 4 and all(tuple(r)[1:] == (None,) * 4 for r in fit)
