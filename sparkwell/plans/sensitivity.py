"""How an association changes with the choice of cohort and of exposure.

Whether young patients, a family history, missing follow-up or earlier cancers are left out is
a choice, and so is what counts as having had a colonoscopy. All choices are compared in one
pass: patients are first counted by what the choices depend on, and only those few counts
are added up for every combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.operators.exact import with_fisher_p_value
from sparkwell.plans.cohort import (_CLEAN_PATIENTS_CTE, MIN_AGE, NO_CANCER, NO_FAMILY_HISTORY, STUDY_GROUPS,
                                    patient_clean)

EXCLUSIONS = ["min_age", "no_history", "followup", "no_prevalent"]
EXPOSURES = ["group", "indication"]


def _stays() -> dict[str, Column]:
    """Per exclusion, whether a patient stays when it is on; a missing value leaves."""
    kept = {"min_age": F.col("age_baseline") >= MIN_AGE, "no_history": F.col("family_history_crc") == NO_FAMILY_HISTORY,
            "followup": F.col("months_followup").isNotNull(), "no_prevalent": F.col("cancer").isin("incident", NO_CANCER)}
    return {name: F.coalesce(c, F.lit(False)) for name, c in kept.items()}


def sensitivity(clean: DataFrame) -> DataFrame:
    """Per exposure and combination of exclusions (true: on), the 2x2 counts as in
    :func:`sparkwell.plans.strata.stratum_counts`, the odds ratio and the exact p-value; always 32 rows."""
    exposed = {"group": F.col("pt_group_ted") == "C", "indication": F.col("indication_clnscpy") != "no colonscopy"}
    cells = (clean.where(F.col("pt_group_ted").isin(STUDY_GROUPS))
                  .groupBy(*(c.alias(f"_{name}") for name, c in {**_stays(), **exposed}.items()),
                           F.coalesce(F.col("cancer") != NO_CANCER, F.lit(True)).alias("_outcome"))
                  .agg(F.count(F.lit(1)).alias("_n")))

    def choices(df: DataFrame) -> DataFrame:
        """Each row once per exposure and combination of exclusions."""
        for name in EXCLUSIONS:
            df = df.withColumn(name, F.explode(F.array(F.lit(True), F.lit(False))))
        return df.withColumn("exposure", F.explode(F.array(*map(F.lit, EXPOSURES))))

    e, o = F.col("_exposed"), F.col("_outcome")
    counted = choices(cells).withColumn("_exposed", F.when(F.col("exposure") == "group", F.col("_group")).otherwise(F.col("_indication")))
    for name in EXCLUSIONS:
        counted = counted.where(~F.col(name) | F.col(f"_{name}"))
    # Combinations without patients have counts of 0.
    none = choices(clean.sparkSession.range(1)).select("exposure", *EXCLUSIONS, F.lit(True).alias("_exposed"),
                                                       F.lit(True).alias("_outcome"), F.lit(0).cast("long").alias("_n"))
    rows = counted.where(e.isNotNull()).select(none.columns).unionByName(none)
    tables = rows.groupBy("exposure", *EXCLUSIONS).agg(*(
        F.sum(F.when(cell, F.col("_n")).otherwise(0)).alias(name)
        for name, cell in {"a": ~e & ~o, "b": ~e & o, "c": e & ~o, "d": e & o}.items()))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    return with_fisher_p_value(tables).select("exposure", *EXCLUSIONS, "a", "b", "c", "d",
                                              F.try_divide(a * d, b * c).alias("odds_ratio"), "p_value")


def cohort_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link between colonoscopy and cancer under every choice of cohort and exposure."""
    return sensitivity(patient_clean(spark, tables_dir))


# Reference SQL (DuckDB) used by the tests; the exact p-value is tested on its own.
COHORT_SENSITIVITY_SQL = _CLEAN_PATIENTS_CTE + """,
b(v) AS (VALUES (true), (false)),
choices AS (
  SELECT exposure, b1.v AS min_age, b2.v AS no_history, b3.v AS followup, b4.v AS no_prevalent
  FROM (VALUES ('group'), ('indication')) x(exposure), b b1, b b2, b b3, b b4
), t AS (
  SELECT k.*, cancer IS DISTINCT FROM 'no cancer' AS o,
         CASE WHEN exposure = 'group' THEN pt_group_ted = 'C' ELSE indication_clnscpy <> 'no colonscopy' END AS e
  FROM choices k LEFT JOIN clean ON pt_group_ted IN ('C', 'NC')
    AND (NOT min_age OR age_baseline >= 40) AND (NOT no_history OR family_history_crc = 'no FHx')
    AND (NOT followup OR months_followup IS NOT NULL) AND (NOT no_prevalent OR cancer IN ('incident', 'no cancer'))
), n AS (
  SELECT exposure, min_age, no_history, followup, no_prevalent, count(*) FILTER (WHERE NOT e AND NOT o) AS a,
         count(*) FILTER (WHERE NOT e AND o) AS b, count(*) FILTER (WHERE e AND NOT o) AS c, count(*) FILTER (WHERE e AND o) AS d
  FROM t GROUP BY ALL
)
SELECT *, CASE WHEN b * c <> 0 THEN CAST(a * d AS DOUBLE) / (b * c) END AS odds_ratio FROM n
"""
