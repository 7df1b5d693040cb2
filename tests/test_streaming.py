"""Streaming jobs: final tables equal the batch results, across several landing files,
late and repeated rows, and a stop/restart in the middle."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkwell.plans import cycles as C
from sparkwell.plans import faults as FA
from sparkwell.plans import trips as T
from sparkwell.streaming import cycles as SC
from sparkwell.streaming import faults as SF
from sparkwell.streaming import signals as SS
from sparkwell.streaming import trips as ST
from sparkwell.streaming.common import run_available
from tests.conftest import assert_same_rows


def _land(spark, df, landing, name, parts, seed_col):
    """Write ``df`` as ``parts`` files named ``<name>-k.parquet``, one per arrival."""
    buckets = df.withColumn("_part", F.abs(F.hash(seed_col)) % parts)
    staging = tempfile.mkdtemp(dir=os.path.dirname(landing))
    for k in range(parts):
        out = os.path.join(staging, f"{name}-{k}")
        buckets.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(landing, f"{name}-{k}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_trip_stream_restart_equals_batch(spark, odd_dir, work):
    trips = spark.read.parquet(f"{odd_dir}/trips.parquet")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, trips, landing, "trips", 3, "trip_id")
    root, ck = f"{work}/t", f"{work}/ck"
    q = ST.start_trip_ingest(spark, landing, root, ck, max_files_per_trigger=1)
    run_available(q)
    # more files land after a stop; the restarted stream picks up only the new ones
    _land(spark, trips.filter("trip_id % 2 = 0"), landing, "trips-late", 2, "trip_id")
    run_available(ST.start_trip_ingest(spark, landing, root, ck))
    expected = T.clean_trips(trips.unionByName(trips.filter("trip_id % 2 = 0")))
    assert_same_rows(_rows(ST.read_clean(spark, root)), _rows(expected))
    rejected = ST.read_rejected(spark, root).count()
    assert rejected + ST.read_clean(spark, root).count() == trips.count() + trips.filter("trip_id % 2 = 0").count()


def test_fault_streams_equal_batch(spark, odd_dir, work):
    faults = spark.read.parquet(f"{odd_dir}/faults.parquet")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, faults, landing, "faults", 3, "fault_id")
    _land(spark, faults.filter("fault_id % 5 = 0"), landing, "faults-again", 1, "fault_id")
    run_available(SF.start_daily_counts(spark, landing, f"{work}/d", f"{work}/ckd"))
    run_available(SF.start_vehicle_day_upsert(spark, landing, f"{work}/v", f"{work}/ckv"))
    # daily counts count every delivered row; the upsert counts each fault once
    all_rows = faults.unionByName(faults.filter("fault_id % 5 = 0"))
    expected_daily = all_rows.groupBy("dt").agg(F.count(F.lit(1)).alias("faults"),
                                                F.count_distinct("vin").alias("vehicles"))
    assert_same_rows(_rows(SF.read_daily(spark, f"{work}/d")), _rows(expected_daily))
    assert_same_rows(_rows(SF.read_vehicle_days(spark, f"{work}/v")), _rows(FA.vehicle_days(faults)))


def test_cycle_merge_equals_dedup(spark, odd_dir, work):
    cycles = spark.read.parquet(f"{odd_dir}/cycles.parquet")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, cycles, landing, "cycles", 3, "seq")
    run_available(SC.start_cycle_merge(spark, landing, f"{work}/c", f"{work}/ck"))
    _land(spark, cycles, landing, "cycles-replay", 2, "seq")
    run_available(SC.start_cycle_merge(spark, landing, f"{work}/c", f"{work}/ck"))
    assert_same_rows(_rows(SC.read_cycles(spark, f"{work}/c")), _rows(C.dedup_cycles(cycles)))


def test_cycle_merge_writes_one_file_a_day(spark, sf_dir, work):
    from sparkwell.streaming.common import table_files
    run_available(SC.start_cycle_merge(spark, table_files(sf_dir, "cycles"), f"{work}/c", f"{work}/ck", pattern="*"))
    cycles = spark.read.parquet(f"{sf_dir}/cycles.parquet")
    days = cycles.select("dt").distinct().count()
    assert cycles.count() > days > 10
    assert len(glob.glob(f"{work}/c/batch_id=0/dt=*/part-*.parquet")) == days  # not one for every task and day


def test_daily_counts_write_few_files_and_split_a_busy_day(spark, work):
    # 30 days of 40 vehicles, a day with 1,200 more, faults without a vehicle, and every fault twice
    faults = spark.range(2400).selectExpr(
        "id AS fault_id", "CASE WHEN id < 1200 THEN concat('V', id % 40) WHEN id % 100 > 0 THEN concat('W', id) END AS vin",
        "date_add(date'2024-01-01', CAST(if(id < 1200, id / 40, 7) AS int)) AS dt", "timestamp_ntz'2024-01-01 10:00:00' AS start_time",
        "1L AS down_t")
    faults.unionAll(faults).coalesce(1).write.parquet(f"{work}/in")
    run_available(SF.start_daily_counts(spark, f"{work}/in", f"{work}/d", f"{work}/ck", pattern="*.parquet"))
    files = glob.glob(f"{work}/d/pairs/batch_id=0/dt=*/part-*.parquet")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 30 < len(files) < 30 + tasks and sum("dt=2024-01-08" in f for f in files) > 1
    assert {r.dt.day: (r.faults, r.vehicles) for r in SF.read_daily(spark, f"{work}/d").collect()} == {
        day: (80, 40) if day != 8 else (2480, 40 + 1188 + 1) for day in range(1, 31)}


def test_a_table_without_batches_costs_no_join(spark, work):
    from sparkwell.operators.merge import read_batches
    none = read_batches(spark, f"{work}/none", "id long, seen long")
    joined = spark.range(3).join(none, "id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "ExistingRDD" not in plan
    assert_same_rows(_rows(joined), [(0, None), (1, None), (2, None)])
    assert none.dtypes == [("id", "bigint"), ("seen", "bigint")] and none.count() == 0


def test_a_micro_batch_reads_its_days_only(spark, odd_dir, work):
    from sparkwell.operators.merge import read_days_of, write_batch
    cycles = spark.read.parquet(f"{odd_dir}/cycles.parquet")
    write_batch(cycles, f"{work}/c", 0, by=["dt"])
    day = cycles.first().dt
    held = read_days_of(spark, f"{work}/c", "seq bigint, dt date", cycles.where(F.col("dt") == F.lit(day)))
    files = {f.split("/dt=")[1][:10] for f in held.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert files == {str(day)} and held.count() == cycles.where(F.col("dt") == F.lit(day)).count()
    assert "PartitionFilters: [isnotnull(dt" in held._jdf.queryExecution().toString()


def test_signal_stream_stores_stretches_and_merges_late_runs(spark, work):
    runs = "vin string, sig_name string, sig_val double, arouse_time long, sleep_time long, val_start_time long, val_end_time long, dt date"
    for value, lo, hi in ((1.0, 0, 3600), (2.0, 100, 200)):
        row = spark.createDataFrame([("v", "veh_spd_kph", value, 0, 3600, lo, hi, None)], runs)
        row.coalesce(1).write.mode("append").parquet(f"{work}/in")
    run_available(SS.start_signal_flatten(spark, f"{work}/in", f"{work}/t", f"{work}/ck", pattern="*.parquet",
                                          max_files_per_trigger=1))
    assert spark.read.parquet(f"{work}/t").count() == 2
    found = {r.collect_time: r.veh_spd_kph for r in SS.read_wide(spark, f"{work}/t").collect()}
    assert found == {t: 2.0 if 100 <= t < 200 else 1.0 for t in range(3600)}


def test_registered_stream_jobs_run(spark, sf_dir):
    assert ST.trip_stream_ingest(spark, sf_dir).count() == T.trip_ingest(spark, sf_dir).count()
    assert SF.fault_stream_daily_counts(spark, sf_dir).count() > 0
    assert SF.fault_vehicle_day_upsert(spark, sf_dir).count() == FA.fault_vehicle_days(spark, sf_dir).count()
    assert SC.cycle_merge(spark, sf_dir).count() == C.cycle_dedup(spark, sf_dir).count()


def test_compacted_cycle_table_reads_the_same(spark, odd_dir, work):
    from sparkwell.operators.merge import compact
    from sparkwell.plans.cycles import dedup_cycles
    from sparkwell.sources.tables import SCHEMAS
    cycles = spark.read.parquet(f"{odd_dir}/cycles.parquet")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, cycles, landing, "cycles", 2, "seq")
    run_available(SC.start_cycle_merge(spark, landing, f"{work}/c", f"{work}/ck"))
    compact(spark, f"{work}/c", SCHEMAS["cycles"], dedup_cycles, f"{work}/c2")
    assert_same_rows(_rows(SC.read_cycles(spark, f"{work}/c2")), _rows(SC.read_cycles(spark, f"{work}/c")))
