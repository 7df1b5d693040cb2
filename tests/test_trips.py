import pytest
from pyspark.sql import functions as F

from sparkwell.plans import trips as T
from tests.conftest import check_against_sql

JOBS_WITH_SQL = [
    (T.trip_speed_distribution, T.TRIP_SPEED_DISTRIBUTION_SQL),
    (T.trip_duration_distribution, T.TRIP_DURATION_DISTRIBUTION_SQL),
    (T.trip_day_half_distribution, T.TRIP_DAY_HALF_DISTRIBUTION_SQL),
    (T.trip_daily_usage, T.TRIP_DAILY_USAGE_SQL),
    (T.trip_usage_by_date, T.TRIP_USAGE_BY_DATE_SQL),
    (T.trip_weekday_hour_counts, T.TRIP_WEEKDAY_HOUR_COUNTS_SQL),
    (T.trip_vehicle_usage, T.TRIP_VEHICLE_USAGE_SQL),
    (T.trip_purpose_distribution, T.TRIP_PURPOSE_DISTRIBUTION_SQL),
    (T.trip_segment_profile, T.TRIP_SEGMENT_PROFILE_SQL),
    (T.trip_segment_series, T.TRIP_SEGMENT_SERIES_SQL),
    (T.trip_segment_true_rates, T.TRIP_SEGMENT_TRUE_RATES_SQL),
    (T.trip_duplicate_report, T.TRIP_DUPLICATE_REPORT_SQL),
    (T.trip_segment_by_vehicle, T.TRIP_SEGMENT_BY_VEHICLE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_trip_jobs_match_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(job(spark, d), sql, d)


def test_ingest_and_rejects_partition_the_log(spark, odd_dir):
    ingest = T.trip_ingest(spark, odd_dir)
    rejects = T.trip_rejects(spark, odd_dir)
    check_against_sql(ingest, T.TRIP_INGEST_SQL, odd_dir)
    check_against_sql(rejects, T.TRIP_REJECTS_SQL, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/trips.parquet").count()
    assert ingest.count() + rejects.count() == raw


def test_bucket_edges(spark):
    # Small made-up trips whose speeds hit the rounding ties and the filter bounds.
    rows = [(1, "V", "2024-01-01 08:00:00", d, 3600.0, 1, 1, 1, 1, 1, 1)
            for d in (5.0, 15.0, 25.0, 35.0, 100.0, 0.0, 100.1)]
    rows += [(2, "V", "", 10.0, 500.0, None, None, None, None, None, None),
             (3, "V", None, 10.0, 0.0, 1, 1, 1, 1, 1, 1),
             (4, "V", "2024-02-30 10:00:00", None, 10.0, 1, 1, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, "trip_id bigint, vin string, start_ts string, distance_km double, "
                                     "duration_s double, num_touchpad bigint, num_speech bigint, "
                                     "num_app_navi bigint, num_app_player bigint, num_app_radio bigint, "
                                     "num_guiding_start bigint")
    clean = T.clean_trips(df)
    speeds = sorted(r.avg_speed for r in clean.filter("trip_id = 1").collect())
    assert speeds == [0.0, 20.0, 20.0, 40.0, 100.0]
    assert clean.filter("trip_id = 2").select("datetime", "hour").first() == (None, None)
    reasons = {r.trip_id: r.reason for r in T.reject_trips(df).collect() if r.trip_id != 1}
    assert reasons == {3: "no_speed", 4: "no_speed"}
    assert T.reject_trips(df).filter("trip_id = 1").count() == 2


def test_duration_buckets_round_half_even(spark):
    df = spark.createDataFrame([(500.0,), (1500.0,), (2500.0,)], "d double")
    from sparkwell.functions import round_even
    assert [r[0] for r in df.select(round_even("d", -3)).collect()] == [0.0, 2000.0, 2000.0]


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    import math
    q = {r.weekday: r for r in T.trip_duration_quantiles(spark, sf_dir).collect()}
    clean = T.clean_trips(spark.read.parquet(f"{sf_dir}/trips.parquet")).filter("weekday is not null")
    rows = clean.select("weekday", "duration_s").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.weekday, []).append(r.duration_s)
    for wd, vals in by_day.items():
        vals.sort()
        n = len(vals)
        assert q[wd].trips == n
        for p, got in ((0.5, q[wd].duration_p50), (0.9, q[wd].duration_p90), (0.99, q[wd].duration_p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
