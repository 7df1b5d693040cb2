"""Time to cancer in the at-risk cohort: the share still free of it, and whether groups differ.

Patients leave the study at different times, most of them without cancer, so plain shares
mislead. Both analyses count who is still under observation at each time. Spark reduces the
patients to one row per distinct follow-up time first; the running counts go over those
rows, of which there are as many as the months have values, however many patients there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import chi2_upper_tail
from sparkwell.plans.cohort import _CLEAN_PATIENTS_CTE, at_risk_cohort


def life_table(cohort: DataFrame) -> DataFrame:
    """Per study group and distinct month: patients at risk, those leaving with and without
    cancer, and the Kaplan-Meier share free of cancer up to and including that month."""
    cancer = F.col("cancer") == "incident"
    leaving = (cohort.groupBy(F.col("pt_group_ted").alias("grp"), F.col("months_followup").alias("months"))
                     .agg(F.count(F.lit(1)).alias("_leaving"), F.count_if(cancer).alias("events")))
    by_time = Window.partitionBy("grp").orderBy("months")
    onwards = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = leaving.withColumn("at_risk", F.sum("_leaving").over(onwards))
    stays = 1 - F.col("events") / F.col("at_risk")
    return at_risk.select("grp", "months", "at_risk", "events", (F.col("_leaving") - F.col("events")).alias("censored"),
                          F.product(stays).over(so_far).alias("survival"))


def log_rank(cohort: DataFrame, group: str = "C") -> DataFrame:
    """One row: events observed and expected in ``group`` (``_c``) and in all others (``_nc``) if the
    time to cancer were the same in both, with the log-rank test.

    Each time with an event adds its share of the events by who was at risk then. Chi-square
    and p-value are null when no time had both groups at risk.
    """
    cancer, inside = F.col("cancer") == "incident", F.col("pt_group_ted") == group
    times = cohort.groupBy("months_followup").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(inside).alias("_inside"),
        F.count_if(cancer).alias("e"), F.count_if(cancer & inside).alias("e_in"))
    onwards = Window.orderBy(F.desc("months_followup")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = times.select("e", "e_in", F.sum("_all").over(onwards).alias("n"), F.sum("_inside").over(onwards).alias("m"))
    e, n, share = F.col("e"), F.col("n"), F.col("m") / F.col("n")
    sums = risk.where(e > 0).agg(
        F.coalesce(F.sum("e_in"), F.lit(0)).alias("observed_c"),
        F.coalesce(F.sum(e - F.col("e_in")), F.lit(0)).alias("observed_nc"),
        F.coalesce(F.sum(e * share), F.lit(0.0)).alias("expected_c"),
        F.coalesce(F.sum(e * (1 - share)), F.lit(0.0)).alias("expected_nc"),
        F.sum(F.when(n > 1, e * share * (1 - share) * (n - e) / (n - 1))).alias("_variance"))
    gap = F.col("observed_c") - F.col("expected_c")
    return (sums.withColumn("chisq", F.try_divide(gap * gap, F.col("_variance"))).drop("_variance")
                .withColumn("p_value", chi2_upper_tail("chisq", 1)))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def cancer_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the at-risk cohort still free of cancer by months of follow-up, per study group."""
    return life_table(at_risk_cohort(spark, tables_dir))


def survival_logrank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-rank test of the time to cancer between the two study groups of the at-risk cohort."""
    return log_rank(at_risk_cohort(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------

CANCER_FREE_SURVIVAL_SQL = _CLEAN_PATIENTS_CTE + """,
t AS (
  SELECT g.grp, g.months, count(*) AS at_risk,
         count(*) FILTER (WHERE months_followup = months AND cancer = 'incident') AS events,
         count(*) FILTER (WHERE months_followup = months AND cancer <> 'incident') AS censored
  FROM (SELECT DISTINCT pt_group_ted AS grp, months_followup AS months FROM at_risk) g
  JOIN at_risk r ON r.pt_group_ted = g.grp AND r.months_followup >= g.months
  GROUP BY ALL
)
SELECT t.grp, t.months, t.at_risk, t.events, t.censored, product(1 - u.events / u.at_risk) AS survival
FROM t JOIN t u ON u.grp = t.grp AND u.months <= t.months GROUP BY ALL
"""

SURVIVAL_LOGRANK_SQL = _CLEAN_PATIENTS_CTE + """,
t AS (
  SELECT e.months, count(*) AS n, count(*) FILTER (WHERE pt_group_ted = 'C') AS m,
         count(*) FILTER (WHERE months_followup = months AND cancer = 'incident') AS e,
         count(*) FILTER (WHERE months_followup = months AND cancer = 'incident' AND pt_group_ted = 'C') AS ec
  FROM (SELECT DISTINCT months_followup AS months FROM at_risk WHERE cancer = 'incident') e
  JOIN at_risk r ON r.months_followup >= e.months GROUP BY ALL
), s AS (
  SELECT CAST(coalesce(sum(ec), 0) AS BIGINT) AS oc, CAST(coalesce(sum(e - ec), 0) AS BIGINT) AS onc,
         coalesce(sum(e * m / n), 0) AS xc, coalesce(sum(e * (n - m) / n), 0) AS xnc,
         sum(e * (m / n) * (1 - m / n) * (n - e) / (n - 1)) FILTER (WHERE n > 1) AS v
  FROM t
)
SELECT oc AS observed_c, onc AS observed_nc, xc AS expected_c, xnc AS expected_nc,
       pow(oc - xc, 2) / nullif(v, 0) AS chisq
FROM s
"""
