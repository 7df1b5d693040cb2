"""Screening-cohort preparation: patch raw workbook cells, recode coded attributes,
tag cancer outcomes from patient ID lists, and select the study cohorts.

Cleaning order: (1) the latest correction of each cell replaces the raw text (a null
correction clears it); (2) exact-value recodes (case and spaces matter, other values
pass through); (3) follow-up months are parsed from text; (4) outcomes are tagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import to_number
from sparkwell.operators.relational import latest_per_key
from sparkwell.session import new_work_dir
from sparkwell.sources.tables import read_table

PATIENT_COLUMNS = ["pt_id", "sex", "age_baseline", "family_history_crc", "death_status",
                   "indication_clnscpy", "pt_group_ted", "months_followup", "enrol_date", "site", "note"]
CLEAN_COLUMNS = PATIENT_COLUMNS + ["cancer", "died_cancer"]

# Exact-value recodes of the coded patient attributes; values not listed are kept.
RECODES: dict[str, dict[str, str]] = {
    "sex": {"f": "F", "M,": "M"},
    "family_history_crc": {"0": "no FHx", "1": "FHx"},
    "death_status": {"0": "alive", "1": "died within 10 years", "2": "died after 10 years"},
    "indication_clnscpy": {"0": "positive FS", "1": "screening", "2": "symptoms", "3": "uncertain",
                           "4": "unknown", "5": "no colonscopy"},
}

# Outcome labels: the default when a patient is on no list, and the cancer-death label.
NO_CANCER = "no cancer"
DIED_FROM_CRC = "died from crc"
STUDY_GROUPS = ["C", "NC"]
MIN_AGE = 40
NO_FAMILY_HISTORY = "no FHx"

# Categorical columns of the cohort that get level tables.
FACTOR_COLUMNS = ["sex", "family_history_crc", "death_status", "pt_group_ted",
                  "indication_clnscpy", "cancer", "died_cancer"]

_INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def _cell_value(text: Column, column: str) -> Column:
    """A correction's text converted to the type of the patient column it patches."""
    if column == "age_baseline":
        return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    if column == "enrol_date":
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The correction with the greatest ``patch_seq`` per ``(pt_id, column_name)``."""
    return latest_per_key(corrections, ["pt_id", "column_name"], "patch_seq")


def apply_corrections(patients: DataFrame, corrections: DataFrame) -> DataFrame:
    """Patch raw cells: per patient, one map of column -> text joins the patient row.

    ``map_contains_key`` decides whether a cell is patched, so a null correction can
    clear a cell (which ``coalesce`` could not). Unknown patients and columns are ignored.
    """
    patchable = [c for c in PATIENT_COLUMNS if c != "pt_id"]
    patches = (latest_corrections(corrections.filter(F.col("column_name").isin(patchable)))
               .groupBy("pt_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "new_value")))
                    .alias("_patch")))
    joined = patients.join(patches, "pt_id", "left")
    cols = []
    for c in PATIENT_COLUMNS:
        if c == "pt_id":
            cols.append(F.col(c))
            continue
        patched = F.coalesce(F.map_contains_key("_patch", F.lit(c)), F.lit(False))
        cols.append(F.when(patched, _cell_value(F.col("_patch")[c], c))
                    .otherwise(F.col(c)).cast(patients.schema[c].dataType).alias(c))
    return joined.select(*cols)


def recode(col: str, mapping: dict[str, str]) -> Column:
    """Replace exact values of ``col`` listed in ``mapping``; keep every other value."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col))


def recode_from(target: str, source: str, mapping: dict[str, str]) -> Column:
    """Set ``target`` from the code in ``source``; with no matching code ``target`` is kept."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.col(source)), F.col(target))


# Code columns of the CSV variant of the patient sheet and the column each one sets.
# The export names them SEX, FHx and DIED; Spark resolves names case-insensitively, so
# SEX would clash with sex and the code columns are read under these names instead.
CODE_COLUMNS = {"sex_code": "sex", "fhx_code": "family_history_crc", "died_code": "death_status"}


def recode_code_columns(df: DataFrame) -> DataFrame:
    """Set sex, family history and death status from the separate raw code columns of
    the CSV variant of the sheet; where a code has no mapping the existing value is kept."""
    return df.withColumns({target: recode_from(target, code, RECODES[target])
                           for code, target in CODE_COLUMNS.items()})


def outcome_tags(outcome_lists: DataFrame) -> DataFrame:
    """Per listed patient: best cancer label (highest priority, then smallest label) and
    whether the patient is on the cancer-death list. One aggregation, combined map-side."""
    best = F.min(F.when(F.col("target") == "cancer", F.struct((-F.col("priority")).alias("p"),
                                                              F.col("label").alias("label"))))
    died = F.max(F.col("target") == "died_cancer")
    return (outcome_lists.groupBy("pt_id")
                         .agg(best.alias("_best"), died.alias("_died"))
                         .select("pt_id", F.col("_best.label").alias("_cancer"), "_died"))


def clean_patients(patients: DataFrame, outcome_lists: DataFrame, corrections: DataFrame,
                   label_corrections: DataFrame | None = None) -> DataFrame:
    """One cleaned row per patient with ``cancer`` and ``died_cancer`` outcome columns.

    ``corrections`` patch raw cells before recoding; ``label_corrections`` (same layout,
    optional) patch cells after recoding, for fixes written against the labels.
    """
    patched = apply_corrections(patients, corrections)
    recoded = patched.withColumns({c: recode(c, m) for c, m in RECODES.items()})
    if label_corrections is not None:
        recoded = apply_corrections(recoded, label_corrections)
    recoded = recoded.withColumn("months_followup", to_number("months_followup"))
    tagged = recoded.join(outcome_tags(outcome_lists), "pt_id", "left")
    return tagged.select(
        *PATIENT_COLUMNS,
        F.coalesce(F.col("_cancer"), F.lit(NO_CANCER)).alias("cancer"),
        F.when(F.coalesce(F.col("_died"), F.lit(False)), F.lit(DIED_FROM_CRC)).otherwise(F.lit("no"))
        .alias("died_cancer"))


def correction_rejects(patients: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that cleaning does not apply, with the reason.

    ``unknown_patient``, else ``unknown_column``, else ``superseded`` (a later patch of
    the same cell exists). The latest patch per cell comes from an aggregation, not a
    window, so a heavily patched cell is combined map-side.
    """
    patchable = [c for c in PATIENT_COLUMNS if c != "pt_id"]
    known = patients.select("pt_id").distinct().withColumn("_known", F.lit(True))
    last = corrections.groupBy("pt_id", "column_name").agg(F.max("patch_seq").alias("_last"))
    joined = (corrections.join(known, "pt_id", "left")
                         .join(last, ["pt_id", "column_name"], "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_patient"))
               .when(~F.col("column_name").isin(patchable), F.lit("unknown_column"))
               .when(F.col("patch_seq") < F.col("_last"), F.lit("superseded")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select("pt_id", "column_name", "new_value", "patch_seq", "reason"))


def _eligible(df: DataFrame) -> Column:
    return (F.col("age_baseline") >= MIN_AGE) & (F.col("family_history_crc") == NO_FAMILY_HISTORY)


def negative_cohort_of(clean: DataFrame) -> DataFrame:
    """Eligible patients (40 or older, no family history) of the study groups C and NC."""
    return clean.filter(F.col("pt_group_ted").isin(STUDY_GROUPS) & _eligible(clean))


def positive_cohort_of(clean: DataFrame) -> DataFrame:
    """Eligible patients of every other (non-null) group."""
    return clean.filter(F.col("pt_group_ted").isNotNull() & ~F.col("pt_group_ted").isin(STUDY_GROUPS)
                        & _eligible(clean))


def at_risk_cohort_of(clean: DataFrame) -> DataFrame:
    """The negative cohort with follow-up and without prevalent cancer."""
    return negative_cohort_of(clean).filter(F.col("months_followup").isNotNull()
                                            & F.col("cancer").isin("incident", NO_CANCER))


def factor_levels(cohort: DataFrame, columns=FACTOR_COLUMNS) -> DataFrame:
    """Level tables: per column, each distinct non-null value, its 1-based sorted position
    and its count. The window ranks the (few) distinct levels, not the patients."""
    long = cohort.unpivot([], list(columns), "column_name", "level").filter(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    rank = F.dense_rank().over(Window.partitionBy("column_name").orderBy("level"))
    return counts.select("column_name", "level", rank.cast("int").alias("level_index"), "n")


def contingency(cohort: DataFrame) -> DataFrame:
    """Colonoscopy group (C = Yes, NC = No) by incident cancer counts; always four cells."""
    cells = (cohort.select(F.when(F.col("pt_group_ted") == "C", "Yes")
                            .when(F.col("pt_group_ted") == "NC", "No").alias("cln"),
                           F.when(F.col("cancer") == "incident", "Yes")
                            .when(F.col("cancer") == NO_CANCER, "No").alias("can"))
                   .groupBy("cln", "can").agg(F.count(F.lit(1)).alias("y")))
    spark = cohort.sparkSession
    frame = spark.createDataFrame([(r, c) for r in ("No", "Yes") for c in ("No", "Yes")],
                                  "cln string, can string")
    return (frame.join(cells, ["cln", "can"], "left")
                 .select("cln", "can", F.coalesce(F.col("y"), F.lit(0)).cast("long").alias("y")))


def summary(clean: DataFrame) -> DataFrame:
    """Cleaned patients by study group, cancer status and cancer death."""
    return clean.groupBy("pt_group_ted", "cancer", "died_cancer").agg(F.count(F.lit(1)).alias("patients"))


def frequency_table(patients: DataFrame, col: str = "family_history_crc") -> DataFrame:
    """Rows per distinct non-null raw value of ``col``, compared exactly."""
    return (patients.filter(F.col(col).isNotNull())
                    .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type, row count, null cells and distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.count_distinct(F.col(c)).alias(f"d_{c}")]
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.col(f"n_{c}").alias("nulls"), F.col(f"d_{c}").alias("distinct_values"))
                     for c in df.columns])
    return (wide.select("_rows", F.inline(rows))
                .select("column_name", "data_type", F.col("_rows").alias("rows"), "nulls", "distinct_values"))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_patients(read_table(spark, tables_dir, "patients"),
                          read_table(spark, tables_dir, "outcome_lists"),
                          read_table(spark, tables_dir, "corrections"))


def patient_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the patient table, write it and the rejected corrections, return the clean table."""
    out_dir = out_dir or new_work_dir(spark, "patients")
    _clean(spark, tables_dir).write.parquet(f"{out_dir}/patients_clean")
    correction_rejects(read_table(spark, tables_dir, "patients"),
                       read_table(spark, tables_dir, "corrections")) \
        .write.parquet(f"{out_dir}/corrections_rejected")
    return spark.read.parquet(f"{out_dir}/patients_clean")


def patient_correction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cleaning does not apply, with the reason."""
    return correction_rejects(read_table(spark, tables_dir, "patients"),
                              read_table(spark, tables_dir, "corrections"))


def patient_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per raw family-history value, compared exactly."""
    return frequency_table(read_table(spark, tables_dir, "patients"))


def patient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count, null count and distinct count of every raw patient column."""
    return profile(read_table(spark, tables_dir, "patients"))


def negative_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible patients (40 or older, no family history) of groups C and NC."""
    return negative_cohort_of(_clean(spark, tables_dir))


def positive_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible patients of every other non-null group."""
    return positive_cohort_of(_clean(spark, tables_dir))


def at_risk_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The negative cohort with follow-up and without prevalent cancer."""
    return at_risk_cohort_of(_clean(spark, tables_dir))


def cohort_factor_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level tables (sorted position and count) of the at-risk cohort's categories."""
    return factor_levels(at_risk_cohort(spark, tables_dir))


def cohort_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colonoscopy group by incident cancer counts of the at-risk cohort, four cells."""
    return contingency(at_risk_cohort(spark, tables_dir))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned patients by study group, cancer status and cancer death."""
    return summary(_clean(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

_PATCHABLE_SQL = ", ".join(f"'{c}'" for c in PATIENT_COLUMNS[1:])


def _patched_col_sql(c: str, typ: str) -> str:
    conv = "p.new_value"
    if c == "age_baseline":
        conv = "CASE WHEN regexp_full_match(p.new_value, '\\s*-?[0-9]+\\s*') THEN TRY_CAST(trim(p.new_value) AS BIGINT) END"
    elif c == "enrol_date":
        conv = "TRY_CAST(p.new_value AS DATE)"
    return (f"CASE WHEN EXISTS (SELECT 1 FROM lastp p WHERE p.pt_id = r.pt_id AND p.column_name = '{c}') "
            f"THEN (SELECT {conv} FROM lastp p WHERE p.pt_id = r.pt_id AND p.column_name = '{c}') "
            f"ELSE r.{c} END AS {c}")


def _recode_sql(c: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RECODES[c].items())
    return f"CASE {c} {whens} ELSE {c} END AS {c}"


_CLEAN_PATIENTS_CTE = f"""
WITH lastp AS (
  SELECT * FROM corrections WHERE column_name IN ({_PATCHABLE_SQL})
  QUALIFY row_number() OVER (PARTITION BY pt_id, column_name ORDER BY patch_seq DESC) = 1
), patched AS (
  SELECT r.pt_id, {', '.join(_patched_col_sql(c, '') for c in PATIENT_COLUMNS[1:])}
  FROM patients r
), recoded AS (
  SELECT pt_id, {', '.join(_recode_sql(c) if c in RECODES else c for c in PATIENT_COLUMNS[1:7])},
         CASE WHEN regexp_full_match(months_followup, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+')
              THEN TRY_CAST(months_followup AS DOUBLE) END AS months_followup,
         enrol_date, site, note
  FROM patched
), tags AS (
  SELECT pt_id,
         arg_min(label, (-priority, label)) FILTER (WHERE target = 'cancer') AS cancer,
         bool_or(target = 'died_cancer') AS died
  FROM outcome_lists GROUP BY pt_id
), clean AS (
  SELECT r.*, coalesce(t.cancer, 'no cancer') AS cancer,
         CASE WHEN coalesce(t.died, false) THEN 'died from crc' ELSE 'no' END AS died_cancer
  FROM recoded r LEFT JOIN tags t USING (pt_id)
), negative AS (
  SELECT * FROM clean WHERE pt_group_ted IN ('C', 'NC') AND age_baseline >= 40
    AND family_history_crc = 'no FHx'
), at_risk AS (
  SELECT * FROM negative WHERE months_followup IS NOT NULL AND cancer IN ('incident', 'no cancer')
)
"""

PATIENT_CLEAN_SQL = _CLEAN_PATIENTS_CTE + "SELECT * FROM clean"
NEGATIVE_COHORT_SQL = _CLEAN_PATIENTS_CTE + "SELECT * FROM negative"
AT_RISK_COHORT_SQL = _CLEAN_PATIENTS_CTE + "SELECT * FROM at_risk"
POSITIVE_COHORT_SQL = _CLEAN_PATIENTS_CTE + """
SELECT * FROM clean WHERE pt_group_ted IS NOT NULL AND pt_group_ted NOT IN ('C', 'NC')
  AND age_baseline >= 40 AND family_history_crc = 'no FHx'
"""
COHORT_SUMMARY_SQL = _CLEAN_PATIENTS_CTE + """
SELECT pt_group_ted, cancer, died_cancer, count(*) AS patients FROM clean GROUP BY ALL
"""
COHORT_CONTINGENCY_SQL = _CLEAN_PATIENTS_CTE + """
, frame AS (SELECT * FROM (VALUES ('No', 'No'), ('No', 'Yes'), ('Yes', 'No'), ('Yes', 'Yes')) v(cln, can))
, cells AS (
  SELECT CASE pt_group_ted WHEN 'C' THEN 'Yes' ELSE 'No' END AS cln,
         CASE cancer WHEN 'incident' THEN 'Yes' ELSE 'No' END AS can, count(*) AS y
  FROM at_risk GROUP BY ALL
)
SELECT f.cln, f.can, CAST(coalesce(c.y, 0) AS BIGINT) AS y FROM frame f LEFT JOIN cells c USING (cln, can)
"""
COHORT_FACTOR_LEVELS_SQL = _CLEAN_PATIENTS_CTE + f"""
SELECT column_name, level, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS level_index, n
FROM (SELECT column_name, level, count(*) AS n
      FROM (UNPIVOT (SELECT {', '.join(FACTOR_COLUMNS)} FROM at_risk)
            ON {', '.join(FACTOR_COLUMNS)} INTO NAME column_name VALUE level)
      GROUP BY ALL)
"""
PATIENT_CORRECTION_REJECTS_SQL = f"""
SELECT c.pt_id, c.column_name, c.new_value, c.patch_seq,
       CASE WHEN c.pt_id NOT IN (SELECT pt_id FROM patients) THEN 'unknown_patient'
            WHEN c.column_name NOT IN ({_PATCHABLE_SQL}) THEN 'unknown_column'
            ELSE 'superseded' END AS reason
FROM corrections c
WHERE c.pt_id NOT IN (SELECT pt_id FROM patients)
   OR c.column_name NOT IN ({_PATCHABLE_SQL})
   OR c.patch_seq < (SELECT max(patch_seq) FROM corrections d
                     WHERE d.pt_id = c.pt_id AND d.column_name = c.column_name)
"""
PATIENT_FREQUENCY_TABLE_SQL = """
SELECT family_history_crc AS value, count(*) AS n FROM patients
WHERE family_history_crc IS NOT NULL GROUP BY 1
"""

PATIENT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM patients"
    for c, t in [("pt_id", "bigint"), ("sex", "string"), ("age_baseline", "bigint"),
                 ("family_history_crc", "string"), ("death_status", "string"),
                 ("indication_clnscpy", "string"), ("pt_group_ted", "string"),
                 ("months_followup", "string"), ("enrol_date", "date"), ("site", "string"),
                 ("note", "string")])
