"""Declared schemas of the input tables and the readers that apply them.

Every table is read with its declared ``StructType`` so that no job depends on schema
inference, and so that a streaming reader and a batch reader see the same columns.
Tables are Parquet, one folder or file per table, named ``<table>.parquet`` under a
tables folder that each job receives as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


_COUNTERS = ("num_touchpad bigint, num_speech bigint, num_app_navi bigint, "
             "num_app_player bigint, num_app_radio bigint, num_guiding_start bigint")

SCHEMAS: dict[str, str] = {
    # One row per trip from the in-car log; start_ts is local text 'yyyy-MM-dd HH:mm:ss'.
    "trips": ("trip_id bigint, vin string, start_ts string, distance_km double, "
              f"duration_s double, {_COUNTERS}"),
    # Daily fleet KPI rates; a day may be loaded several times (load_ts).
    "kpi_daily": ("dt date, easy_abroad_rate double, load_mode_rate double, "
                  "lifting_mode_rate double, load_ts timestamp_ntz"),
    # Detected faults, filed under the day partition dt; start_time is local time.
    "faults": "fault_id bigint, vin string, dt date, start_time timestamp_ntz, down_t bigint",
    # Wake-to-sleep running cycles; a re-delivery has a higher seq.
    "cycles": "seq bigint, vin string, start_time timestamp_ntz, end_time timestamp_ntz, dt date",
    # Run-length-encoded signals: sig_val holds over [val_start_time, val_end_time).
    "signals": ("vin string, sig_name string, sig_val double, arouse_time bigint, "
                "sleep_time bigint, val_start_time bigint, val_end_time bigint, dt date"),
    # Damper controller samples: suspension velocity and damper current per corner.
    "damper_samples": ("sample_id bigint, vin string, dt date, vel_fl double, vel_fr double, "
                       "vel_rl double, vel_rr double, cur_fl double, cur_fr double, "
                       "cur_rl double, cur_rr double"),
    # Damper samples with the local time they were taken at.
    "damper_log": ("log_id bigint, vin string, dt date, sample_time timestamp_ntz, vel_fl double, vel_fr double, "
                   "vel_rl double, vel_rr double, cur_fl double, cur_fr double, cur_rl double, cur_rr double"),
    # Force calibration grid per axle over current x velocity.
    "damper_grid": "axle string, cur double, vel double, force double",
    # Reference soft/hard force curves per curve set (front y1/y2, rear y3/y4).
    "damper_envelopes": "curve_set string, x double, y1 double, y2 double, y3 double, y4 double",
    # Raw cohort workbook rows (first sheet, eleven columns).
    "patients": ("pt_id bigint, sex string, age_baseline bigint, family_history_crc string, "
                 "death_status string, indication_clnscpy string, pt_group_ted string, "
                 "months_followup string, enrol_date date, site string, note string"),
    # Patient ID lists per outcome target; the higher priority label wins.
    "outcome_lists": "pt_id bigint, target string, label string, priority int",
    # Single-cell patches to raw patient rows, applied in patch_seq order.
    "corrections": "pt_id bigint, column_name string, new_value string, patch_seq bigint",
}


def schema_of(name: str) -> str:
    """The declared schema of table ``name`` as a DDL string (accepted by every reader)."""
    return SCHEMAS[name]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but an absent source gives an empty table of the same schema.

    Only a missing path is tolerated; any other failure (a corrupt file, a schema
    mismatch) still raises, so that real errors are not hidden behind empty results.
    """
    try:
        df = read_table(spark, tables_dir, name)
        df.schema  # resolves the path now, not at the first action
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema_of(name))


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Register the tables of ``tables_dir`` as temporary views under their names, so
    that analysts can query them with ``spark.sql(text, args={...})`` and bound
    parameters instead of values spliced into the SQL text."""
    names = list(names) if names is not None else list(SCHEMAS)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names
