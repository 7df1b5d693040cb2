"""Scheduled entry points: refresh every output of a workload and write them all.

Each run writes into a fresh folder under the output root: shared intermediates (the
cleaned trip table, the per-fault cycle matches) are written once and read back, so
the outputs built on them do not recompute them and their lineage stays short. The
returned manifest lists every written output with its row count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.plans import cycles, damper, faults, kpi, signals, trips
from sparkwell.session import new_work_dir
from sparkwell.sources.files import export_csv
from sparkwell.sources.tables import read_table

MANIFEST_SCHEMA = "output string, path string, rows bigint"


def _write_all(spark: SparkSession, out_dir: str, outputs: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    manifest = []
    for name, build in outputs.items():
        path = f"{out_dir}/{name}"
        build().write.parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def trip_report_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the trip log, then write every trip distribution and the segment profile."""
    out_dir = out_dir or new_work_dir(spark, "trip_report")
    raw = read_table(spark, tables_dir, "trips")
    clean_path, reject_path = trips.write_trip_tables(trips.clean_trips(raw), trips.reject_trips(raw), out_dir)
    clean = spark.read.parquet(clean_path)
    profile_path = f"{out_dir}/trip_segment_profile"
    trips.segment_profile(clean).write.parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    outputs = {
        "trip_speed_distribution": lambda: trips.speed_distribution(clean),
        "trip_duration_distribution": lambda: trips.duration_distribution(clean),
        "trip_day_half_distribution": lambda: trips.day_half_distribution(clean),
        "trip_daily_usage": lambda: trips.daily_usage(clean),
        "trip_usage_by_date": lambda: trips.usage_by_date(clean),
        "trip_segment_series": lambda: trips.segment_series(profile),
        "trip_segment_true_rates": lambda: trips.segment_true_rates(clean),
        "trip_purpose_distribution": lambda: trips.purpose_distribution(clean),
        "trip_weekday_hour_counts": lambda: trips.weekday_hour_counts(clean),
        "trip_vehicle_usage": lambda: trips.vehicle_usage(clean),
        "trip_duration_quantiles": lambda: trips.duration_quantiles(clean),
    }
    manifest = _write_all(spark, out_dir, outputs)
    base = spark.createDataFrame(
        [("trips_clean", clean_path, clean.count()),
         ("trips_rejected", reject_path, spark.read.parquet(reject_path).count()),
         ("trip_segment_profile", profile_path, profile.count())], MANIFEST_SCHEMA)
    return base.unionByName(manifest)


def telemetry_daily_refresh(spark: SparkSession, tables_dir: str, as_of=faults.DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Refresh every fleet dashboard output for the reference date ``as_of``: KPI cards,
    fault trends, the vehicle-day list and its first page, the day's report with CSV
    exports, cycle matching, traces and signal statistics of the day's faults, and the
    day's damper force views."""
    out_dir = out_dir or new_work_dir(spark, f"telemetry_{as_of}")
    day = _dt.date.fromisoformat(str(as_of))
    kpi_daily = read_table(spark, tables_dir, "kpi_daily")
    fault_rows = read_table(spark, tables_dir, "faults")
    cycle_rows = read_table(spark, tables_dir, "cycles")
    signal_rows = read_table(spark, tables_dir, "signals")
    samples = read_table(spark, tables_dir, "damper_samples")
    grid = read_table(spark, tables_dir, "damper_grid")
    envelopes = read_table(spark, tables_dir, "damper_envelopes")

    # Faults of the day and their traces are shared by two outputs: written once.
    day_faults = fault_rows.filter(F.col("dt") == F.lit(day))
    traces_path = f"{out_dir}/fault_traces"
    signals.fault_traces_of(day_faults, signal_rows.filter(F.col("dt") == F.lit(day))) \
        .write.parquet(traces_path)
    forces_path = f"{out_dir}/damper_forces"
    damper.forces(samples.filter(F.col("dt") == F.lit(day)), grid).write.parquet(forces_path)
    traces, forces = spark.read.parquet(traces_path), spark.read.parquet(forces_path)

    export_csv(faults.day_vehicle_counts(fault_rows, day).select("row_index", "vin", "dt", "times"),
               f"{out_dir}/exports/fault_vehicles_{day}.csv")
    export_csv(faults.day_fault_rows(fault_rows, day), f"{out_dir}/exports/fault_details_{day}.csv")
    outputs = {
        "kpi_cards": lambda: kpi.cards(kpi_daily),
        "kpi_history": lambda: kpi.history(kpi_daily),
        "fault_trend_daily": lambda: faults.fault_trend(fault_rows, "day", day),
        "fault_trend_weekly": lambda: faults.fault_trend(fault_rows, "week", day),
        "fault_trend_monthly": lambda: faults.fault_trend(fault_rows, "month", day),
        "fault_vehicle_days": lambda: faults.vehicle_days(fault_rows, day - _dt.timedelta(days=11), day),
        "fault_vehicle_day_page": lambda: faults.vehicle_day_page(fault_rows),
        "daily_fault_totals": lambda: faults.day_totals(fault_rows, day),
        "fault_cycles": lambda: cycles.faults_with_cycles(day_faults, cycle_rows.filter(F.col("dt") == F.lit(day))),
        "fault_signal_stats": lambda: signals.fault_stats(traces),
        "damper_force_quantiles": lambda: damper.force_quantiles(forces),
        "damper_envelope_exceedance": lambda: damper.envelope_exceedance(forces, envelopes),
        "damper_overlay": lambda: damper.overlay(forces, envelopes),
    }
    manifest = _write_all(spark, out_dir, outputs)
    base = spark.createDataFrame([("fault_traces", traces_path, traces.count()),
                                  ("damper_forces", forces_path, forces.count())], MANIFEST_SCHEMA)
    return base.unionByName(manifest)
