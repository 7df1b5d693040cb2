import pytest
from pyspark.sql import functions as F

from sparkwell.plans import cycles as C
from sparkwell.plans import faults as FA
from sparkwell.plans import kpi as K
from tests.conftest import check_against_sql

JOBS_WITH_SQL = [
    (FA.fault_trend_daily, FA.FAULT_TREND_DAILY_SQL),
    (FA.fault_trend_weekly, FA.FAULT_TREND_WEEKLY_SQL),
    (FA.fault_trend_monthly, FA.FAULT_TREND_MONTHLY_SQL),
    (FA.fault_vehicle_days, FA.FAULT_VEHICLE_DAYS_SQL),
    (FA.fault_vehicle_day_page, FA.FAULT_VEHICLE_DAY_PAGE_SQL),
    (FA.fault_details, FA.FAULT_DETAILS_SQL),
    (FA.daily_fault_totals, FA.DAILY_FAULT_TOTALS_SQL),
    (FA.daily_fault_vehicle_export, FA.DAILY_FAULT_VEHICLE_EXPORT_SQL),
    (FA.daily_fault_details_export, FA.DAILY_FAULT_DETAILS_EXPORT_SQL),
    (FA.fault_downtime_by_vehicle, FA.FAULT_DOWNTIME_BY_VEHICLE_SQL),
    (FA.top_fault_vehicles, FA.TOP_FAULT_VEHICLES_SQL),
    (FA.fault_recurrence, FA.FAULT_RECURRENCE_SQL),
    (K.kpi_cards, K.KPI_CARDS_SQL),
    (K.kpi_history, K.KPI_HISTORY_SQL),
    (K.kpi_upsert, K.KPI_UPSERT_SQL),
    (C.cycle_dedup, C.CYCLE_DEDUP_SQL),
    (C.cycle_windows_job, C.CYCLE_WINDOWS_SQL),
    (C.vehicle_awake_time, C.VEHICLE_AWAKE_TIME_SQL),
    (C.fault_cycles, C.FAULT_CYCLES_SQL),
    (C.fault_cycle_coverage, C.FAULT_CYCLE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_telemetry_jobs_match_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(job(spark, d), sql, d)


def test_fault_details_of_selected_vehicle_days(spark, sf_dir):
    faults = spark.read.parquet(f"{sf_dir}/faults.parquet")
    chosen = [(r.vin, r.dt) for r in faults.select("vin", "dt").distinct().orderBy("dt", "vin").limit(3).collect()]
    selection = spark.createDataFrame([(*c, 1) for c in chosen] + [(*chosen[0], 2), ("none", chosen[0][1], 3)], "vin string, dt date, times long")
    found = [tuple(r) for r in FA.fault_details(spark, sf_dir, selection).collect()]
    expected = [tuple(r) for r in faults.collect() if (r.vin, r.dt) in chosen]
    assert sorted(found) == sorted(expected) and 0 < len(found) < faults.count()


def test_reversed_range_is_rejected(spark, sf_dir):
    with pytest.raises(ValueError):
        FA.fault_vehicle_days(spark, sf_dir, start="2024-03-02", end="2024-03-01")


def test_daily_totals_without_faults(spark, sf_dir):
    row = FA.daily_fault_totals(spark, sf_dir, day="2030-01-01").collect()
    assert [tuple(r) for r in row][0][1:] == (0, 0)


def test_approx_distinct_within_tolerance(spark, sf_dir):
    exact = {r.dt: r.n for r in spark.read.parquet(f"{sf_dir}/faults.parquet")
             .groupBy("dt").agg(F.count_distinct("vin").alias("n")).collect()}
    for r in FA.fault_daily_distinct_approx(spark, sf_dir).collect():
        assert abs(r.vehicles - exact[r.dt]) <= 0.05 * exact[r.dt]


def test_cycle_enclosure_slack(spark):
    # One made-up cycle over epochs 1000-2000 (local time = epoch + 8 h); padded by 500 s
    # and with 3 s slack it encloses a fault over 497-2503 but not one starting at 496
    # or ending at 2504.
    import datetime as dt
    base = dt.datetime(1970, 1, 1, 8, 0, 0)
    day = dt.date(1970, 1, 1)
    cyc = spark.createDataFrame([(1, "V", base + dt.timedelta(seconds=1000), base + dt.timedelta(seconds=2000), day)],
                                "seq bigint, vin string, start_time timestamp_ntz, end_time timestamp_ntz, dt date")
    f = spark.createDataFrame([(1, "V", day, base + dt.timedelta(seconds=497), 2006),
                               (2, "V", day, base + dt.timedelta(seconds=496), 10),
                               (3, "V", day, base + dt.timedelta(seconds=497), 2007),
                               (4, "V", day, base + dt.timedelta(seconds=1000), None)],
                              "fault_id bigint, vin string, dt date, start_time timestamp_ntz, down_t bigint")
    got = {r.fault_id: r.cycle_arouse_time for r in C.faults_with_cycles(f, cyc).collect()}
    assert got == {1: 500, 2: None, 3: None, 4: None}


def test_kpi_cards_text(spark):
    import datetime as dt
    rows = [(dt.date(2024, 1, 1), 0.30, 0.5, None, dt.datetime(2024, 1, 2)),
            (dt.date(2024, 1, 2), 0.25, 0.5, 0.1, dt.datetime(2024, 1, 3)),
            (dt.date(2024, 1, 2), 0.99, 0.9, 0.9, dt.datetime(2024, 1, 2))]
    kpi = spark.createDataFrame(rows, "dt date, easy_abroad_rate double, load_mode_rate double, "
                                      "lifting_mode_rate double, load_ts timestamp_ntz")
    got = {r.metric: r for r in K.cards(kpi).collect()}
    ea = got["easy_abroad_rate"]
    assert (ea.value_text, ea.change_text, ea.trend) == ("25.00%", "-5.00%", "🔻5.00%")
    assert got["load_mode_rate"].trend == "🔺0.00%"
    assert got["lifting_mode_rate"].trend is None and got["lifting_mode_rate"].value_text == "10.00%"


def test_kpi_upsert_batches_in_any_order(spark, sf_dir, tmp_path):
    kpi = spark.read.parquet(f"{sf_dir}/kpi_daily.parquet")
    root = str(tmp_path / "kpi")
    late = kpi.filter("load_ts >= timestamp_ntz'2024-02-15 00:00:00'")
    early = kpi.filter("load_ts < timestamp_ntz'2024-02-15 00:00:00'")
    K.upsert_loads(spark, root, late, 1)
    K.upsert_loads(spark, root, early, 2)
    again = K.upsert_loads(spark, root, early, 3)
    check_against_sql(again, K.KPI_UPSERT_SQL, sf_dir)


def test_daily_exports_write_indexed_csv(spark, sf_dir, tmp_path):
    import csv
    import glob
    df = FA.daily_fault_details_export(spark, sf_dir, out_dir=str(tmp_path))
    rows = []
    for part in sorted(glob.glob(str(tmp_path / "fault_details_2024-03-31.csv" / "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header[0] == "" and header[1:] == ["fault_id", "vin", "dt", "start_time", "down_t"]
            rows += list(reader)
    assert [int(r[0]) for r in rows] == list(range(df.count()))
    expected = [str(r.fault_id) for r in df.orderBy("row_index").collect()]
    assert [r[1] for r in rows] == expected


def test_csv_round_trip_and_views(spark, sf_dir, tmp_path):
    from sparkwell.sources.files import export_csv, read_csv
    from sparkwell.sources.tables import register_views
    faults = FA.day_fault_rows(spark.read.parquet(f"{sf_dir}/faults.parquet"))
    path = export_csv(faults, str(tmp_path / "faults.csv"))
    back = read_csv(spark, path, "row_index bigint, fault_id bigint, vin string, dt date, "
                                 "start_time timestamp_ntz, down_t bigint", null_value="")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, faults.collect()))
    register_views(spark, sf_dir, ["faults"])
    n = spark.sql("SELECT count(*) FROM faults WHERE dt = :day", args={"day": "2024-03-31"}).first()[0]
    assert n == faults.count()


def test_recurrence_edges(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    # made-up faults of one vehicle: equal starts, a gap of exactly one hour across a
    # bucket border, and one beyond the window
    offs = [(1, 100), (2, 100), (3, 3700), (4, 7301), (5, 20000)]
    f = spark.createDataFrame([(i, "V", dt.date(2024, 1, 1), base + dt.timedelta(seconds=o), 1) for i, o in offs],
                              "fault_id bigint, vin string, dt date, start_time timestamp_ntz, down_t bigint")
    r = FA.recurrence(f).first()
    assert (r.faults, r.recurring_faults) == (5, 2)
