"""Association between colonoscopy group and incident cancer in the at-risk cohort.

The cohort is reduced by Spark to the four cells of a 2x2 table (colonoscopy ``cln``
Yes/No by incident cancer ``can`` Yes/No, baseline level 'No'); everything after that
works on those cells:

* Poisson log-linear models of the cell counts -- saturated (with interaction) and
  additive (independence) -- have closed-form maximum-likelihood fits, so estimates,
  standard errors, deviances, log-likelihoods and AIC are column expressions;
* the likelihood-ratio test and single-term deletion compare the two fits;
* Fisher's exact test and the conditional odds ratio sum over the hypergeometric
  support, generated and aggregated by Spark (:mod:`sparkwell.operators.exact`);
* the person-time Poisson regression is fitted by Newton's method to the cases and
  person-years that Spark sums per group, sex and age.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions import chi2_upper_tail, log_gamma, normal_two_sided_p
from sparkwell.operators.exact import Table2x2, conditional_odds_ratio, fisher_p_value, support_frame
from sparkwell.plans.cohort import COHORT_CONTINGENCY_SQL as _CELLS_SQL
from sparkwell.plans.cohort import _CLEAN_PATIENTS_CTE, at_risk_cohort, contingency

SATURATED_TERMS = ["(Intercept)", "clnYes", "canYes", "clnYes:canYes"]
ADDITIVE_TERMS = ["(Intercept)", "clnYes", "canYes"]
MODEL_PARAMETERS = {"saturated": 4, "additive": 3}


def cells_wide(cells: DataFrame) -> DataFrame:
    """One row ``a, b, c, d``: a = (No, No), b = (No, Yes), c = (Yes, No), d = (Yes, Yes)."""
    def cell(r: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("cln") == r) & (F.col("can") == c), F.col("y"))),
                          F.lit(0)).cast("long")
    return cells.agg(cell("No", "No").alias("a"), cell("No", "Yes").alias("b"),
                     cell("Yes", "No").alias("c"), cell("Yes", "Yes").alias("d"))


def _terms(rows: list[tuple[str, Column, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("term"), e.alias("estimate"), s.alias("std_error"))
                              for n, e, s in rows]))


def _with_tests(df: DataFrame) -> DataFrame:
    z = F.col("estimate") / F.col("std_error")
    return df.select("term", "estimate", "std_error", z.alias("z"), normal_two_sided_p(z).alias("p_value"))


def saturated_fit(cells: DataFrame) -> DataFrame:
    """Saturated Poisson fit: estimates are log cell ratios; any zero cell gives nulls."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)

    def g(x: Column) -> Column:
        return F.when(ok, x)
    rows = [("(Intercept)", g(F.log(a)), g(F.sqrt(1 / a))),
            ("clnYes", g(F.log(c / a)), g(F.sqrt(1 / a + 1 / c))),
            ("canYes", g(F.log(b / a)), g(F.sqrt(1 / a + 1 / b))),
            ("clnYes:canYes", g(F.log(a * d / (b * c))), g(F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)))]
    return _with_tests(cells_wide(cells).select(_terms(rows)))


def additive_fit(cells: DataFrame) -> DataFrame:
    """Independence Poisson fit: fitted cells are row total x column total / n."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n, r0, r1, k0, k1 = a + b + c + d, a + b, c + d, a + c, b + d
    ok = (r0 > 0) & (r1 > 0) & (k0 > 0) & (k1 > 0)

    def g(x: Column) -> Column:
        return F.when(ok, x)
    rows = [("(Intercept)", g(F.log(r0 * k0 / n)), g(F.sqrt(1 / r0 + 1 / k0 - 1 / n))),
            ("clnYes", g(F.log(r1 / r0)), g(F.sqrt(1 / r0 + 1 / r1))),
            ("canYes", g(F.log(k1 / k0)), g(F.sqrt(1 / k0 + 1 / k1)))]
    return _with_tests(cells_wide(cells).select(_terms(rows)))


def _xlogx_ratio(y: Column, mu: Column) -> Column:
    """``y ln(y / mu)``, taken as 0 when ``y`` is 0."""
    return F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))


def fitted_cells(cells: DataFrame) -> DataFrame:
    """Per model and cell: count, fitted mean and the deviance and log-likelihood terms.

    The margins are window sums over the four cell rows (no raw data is involved).
    """
    y = F.col("y").cast("double")
    n = F.sum(y).over(Window.partitionBy())
    row = F.sum(y).over(Window.partitionBy("cln"))
    col = F.sum(y).over(Window.partitionBy("can"))
    base = cells.select("cln", "can", "y", n.alias("_n"), F.coalesce(F.try_divide(row * col, n), F.lit(0.0)).alias("_add"))
    fits = base.select("cln", "can", "y", "_n", F.inline(F.array(
        F.struct(F.lit("saturated").alias("model"), F.col("y").cast("double").alias("fitted")),
        F.struct(F.lit("additive").alias("model"), F.col("_add").alias("fitted")))))
    yy, mu = F.col("y").cast("double"), F.col("fitted")
    dev = F.lit(2.0) * (_xlogx_ratio(yy, mu) - (yy - mu))
    loglik = F.when(yy > 0, yy * F.log(mu)).otherwise(0.0) - mu - log_gamma(yy + 1)
    null_dev = F.lit(2.0) * (_xlogx_ratio(yy, F.col("_n") / 4) - (yy - F.col("_n") / 4))
    return fits.select("model", "cln", "can", "y", "fitted", dev.alias("_dev"), loglik.alias("_ll"),
                       null_dev.alias("_null_dev"))


def deviance_residuals(cells: DataFrame) -> DataFrame:
    """Fitted counts and signed deviance residuals per model and cell."""
    f = fitted_cells(cells)
    resid = F.signum(F.col("y") - F.col("fitted")) * F.sqrt(F.greatest(F.col("_dev"), F.lit(0.0)))
    return f.select("model", "cln", "can", "y", "fitted", resid.alias("deviance_residual"))


def model_summary(cells: DataFrame) -> DataFrame:
    """Per model: null and residual deviance, degrees of freedom, log-likelihood and AIC."""
    params = F.when(F.col("model") == "saturated", 4).otherwise(3)
    agg = (fitted_cells(cells).groupBy("model")
           .agg(F.sum("_null_dev").alias("null_deviance"), F.sum("_dev").alias("residual_deviance"),
                F.sum("_ll").alias("log_likelihood")))
    return agg.select("model", params.cast("int").alias("parameters"), "null_deviance",
                      F.lit(3).alias("null_df"), "residual_deviance",
                      (F.lit(4) - params).cast("int").alias("residual_df"), "log_likelihood",
                      (F.lit(-2.0) * F.col("log_likelihood") + 2 * params).alias("aic"))


def _models_side_by_side(cells: DataFrame) -> DataFrame:
    """One row with the saturated (``f_``) and additive (``r_``) model statistics."""
    s = model_summary(cells)
    stats = [c for c in s.columns if c != "model"]
    pick = [F.max(F.when(F.col("model") == m, F.col(c))).alias(f"{p}_{c}")
            for m, p in (("saturated", "f"), ("additive", "r")) for c in stats]
    return s.agg(*pick)


def drop_terms(cells: DataFrame) -> DataFrame:
    """Single-term deletion of the saturated model: only the interaction can be dropped."""
    m = _models_side_by_side(cells)
    lrt = F.col("r_residual_deviance") - F.col("f_residual_deviance")
    return m.select(F.inline(F.array(
        F.struct(F.lit("<none>").alias("term"), F.lit(None).cast("int").alias("df"),
                 F.col("f_residual_deviance").alias("deviance"), F.col("f_aic").alias("aic"),
                 F.lit(None).cast("double").alias("lrt"), F.lit(None).cast("double").alias("p_value")),
        F.struct(F.lit("cln:can").alias("term"), F.lit(1).cast("int").alias("df"),
                 F.col("r_residual_deviance").alias("deviance"), F.col("r_aic").alias("aic"),
                 lrt.alias("lrt"), chi2_upper_tail(lrt, 1).alias("p_value")))))


def lr_test(cells: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Likelihood-ratio test of saturated against additive; keep the simpler model
    unless the interaction is significant at ``alpha``."""
    m = _models_side_by_side(cells)
    chisq = F.lit(2.0) * (F.col("f_log_likelihood") - F.col("r_log_likelihood"))
    p = chi2_upper_tail(chisq, 1)
    return m.select(F.col("f_log_likelihood").alias("loglik_full"),
                    F.col("r_log_likelihood").alias("loglik_reduced"),
                    F.lit(1).alias("df_diff"), chisq.alias("chisq"), p.alias("p_value"),
                    F.when(p >= alpha, "additive").otherwise("saturated").alias("chosen_model"))


def table_of(cells: DataFrame) -> Table2x2:
    """The four counts as a small driver-side value (the output of the aggregation)."""
    r = cells_wide(cells).first()
    return Table2x2(int(r.a), int(r.b), int(r.c), int(r.d))


def fisher_test(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Two-sided Fisher exact p-value and the sample odds ratio ``ad / bc``."""
    t = table_of(cells)
    p = fisher_p_value(support_frame(spark, t), t) if t.n > 0 else None
    sample_or = (t.a * t.d) / (t.b * t.c) if t.b * t.c != 0 else None
    return spark.createDataFrame([(p, float(sample_or) if sample_or is not None else None)],
                                 "p_value double, sample_odds_ratio double")


def fisher_odds_ratio(spark: SparkSession, cells: DataFrame, conf_level: float = 0.95) -> DataFrame:
    """Conditional maximum-likelihood odds ratio with its exact confidence interval."""
    t = table_of(cells)
    est = (None, None, None)
    if t.n > 0:
        support = support_frame(spark, t).cache()
        est = conditional_odds_ratio(support, t, conf_level)
        support.unpersist()
    return spark.createDataFrame([est], "odds_ratio double, conf_low double, conf_high double")


def incidence(cohort: DataFrame, per: float = 100_000.0) -> DataFrame:
    """Incident cancers per ``per`` person-years, per study group and overall ('ALL').

    One rollup pass; a zero row guarantees the overall line even for an empty cohort.
    """
    rolled = (cohort.rollup("pt_group_ted")
              .agg(F.count(F.lit(1)).alias("patients"),
                   F.count_if(F.col("cancer") == "incident").alias("cases"),
                   F.sum(F.col("months_followup") / 12.0).alias("person_years"),
                   F.grouping_id().alias("_gid"))
              .select(F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("pt_group_ted")).alias("grp"),
                      "patients", "cases", "person_years"))
    zero = cohort.sparkSession.createDataFrame([("ALL", 0, 0, 0.0)],
                                               "grp string, patients bigint, cases bigint, person_years double")
    merged = (rolled.unionByName(zero).groupBy("grp")
              .agg(F.sum("patients").cast("long").alias("patients"), F.sum("cases").cast("long").alias("cases"),
                   F.sum("person_years").alias("person_years")))
    return merged.withColumn("rate_per_100k",
                             F.when(F.col("person_years") != 0,
                                    F.col("cases") / F.col("person_years") * per))


def _poisson_newton(x: np.ndarray, cases: np.ndarray, years: np.ndarray, steps: int = 100):
    """Estimates and standard errors of log rates ``x @ b``, or None where they do not exist."""
    if not cases.sum():
        return None
    centre = np.append(np.zeros(x.shape[1] - 1), np.average(x[:, -1], weights=years))
    z = x - centre
    b = np.zeros(x.shape[1])
    b[0] = np.log(cases.sum() / years.sum())
    for _ in range(steps):
        mean = years * np.exp(np.clip(z @ b, -700, 50))
        information = (z * mean[:, None]).T @ z
        if np.linalg.matrix_rank(information) < len(b):
            return None
        step = np.linalg.solve(information, z.T @ (cases - mean))
        b = b + step / max(1.0, np.abs(z @ step).max() / 5)
        if np.abs(step).max() < 1e-10:
            back = np.eye(len(b))
            back[0] -= centre  # the intercept at age 0 instead of the mean age
            covariance = back @ np.linalg.inv(information) @ back.T
            return back @ b, np.sqrt(np.diag(covariance))
    return None


def person_time_regression(cohort: DataFrame) -> DataFrame:
    """Poisson regression of incident cancer on colonoscopy group, sex and age, with log
    person-years as offset.

    Patients with the same group, sex and age in years enter the likelihood only through
    their cases and person-years, so Spark sums those and the few hundred sums are fitted by
    Newton's method. Where no estimate exists (no cases, a group or sex without cases or
    without patients), the steps do not settle or the information matrix is singular, and
    every value is null.
    """
    terms = ["(Intercept)", "clnYes", "sexM", "age_baseline"]
    rows = (cohort.filter(F.col("sex").isin("F", "M") & F.col("age_baseline").isNotNull() & (F.col("months_followup") > 0))
                  .groupBy((F.col("pt_group_ted") == "C").cast("double").alias("clnYes"),
                           (F.col("sex") == "M").cast("double").alias("sexM"),
                           F.col("age_baseline").cast("double").alias("age"))
                  .agg(F.sum((F.col("cancer") == "incident").cast("double")).alias("cases"),
                       F.sum(F.col("months_followup") / 12.0).alias("years")))
    sums = np.array([[0.0 if v is None else v for v in r] for r in rows.collect()]).reshape(-1, 5)
    fit = _poisson_newton(np.column_stack([np.ones(len(sums)), sums[:, :3]]), sums[:, 3], sums[:, 4])
    values = [(None, None)] * len(terms) if fit is None else list(zip(*(v.tolist() for v in fit)))
    out = cohort.sparkSession.createDataFrame([(t, e, s) for t, (e, s) in zip(terms, values)],
                                              "term string, estimate double, std_error double")
    return _with_tests(out)


def report(spark: SparkSession, cohort: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One-row study report: cohort size, cells, both fits' key numbers, both tests and
    the chosen model."""
    cells = contingency(cohort).cache()
    t = table_of(cells)
    sat = {r.term: r for r in saturated_fit(cells).collect()}
    lrt = lr_test(cells, alpha).first()
    fisher = fisher_test(spark, cells).first()
    orow = fisher_odds_ratio(spark, cells).first()
    summ = {r.model: r for r in model_summary(cells).collect()}
    row = (t.n, t.a, t.b, t.c, t.d,
           sat["clnYes:canYes"].estimate, sat["clnYes:canYes"].p_value,
           summ["additive"].residual_deviance, summ["saturated"].aic, summ["additive"].aic,
           lrt.chisq, lrt.p_value, fisher.p_value, fisher.sample_odds_ratio,
           orow.odds_ratio, orow.conf_low, orow.conf_high, lrt.chosen_model)
    cells.unpersist()
    return spark.createDataFrame([row], (
        "patients bigint, a bigint, b bigint, c bigint, d bigint, interaction_estimate double, "
        "interaction_p double, additive_deviance double, saturated_aic double, additive_aic double, "
        "lr_chisq double, lr_p double, fisher_p double, sample_odds_ratio double, "
        "conditional_odds_ratio double, conf_low double, conf_high double, chosen_model string"))


# ---------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------

def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contingency(at_risk_cohort(spark, tables_dir))


def poisson_saturated_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saturated Poisson fit of the at-risk cohort's 2x2 counts: one row per term."""
    return saturated_fit(_cells(spark, tables_dir))


def poisson_additive_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independence (main-effects) Poisson fit of the 2x2 counts: one row per term."""
    return additive_fit(_cells(spark, tables_dir))


def poisson_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviances, degrees of freedom, log-likelihood and AIC of both Poisson fits."""
    return model_summary(_cells(spark, tables_dir))


def poisson_deviance_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted counts and deviance residuals per model and cell."""
    return deviance_residuals(_cells(spark, tables_dir))


def poisson_drop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-term deletion table of the saturated model (only the interaction can go)."""
    return drop_terms(_cells(spark, tables_dir))


def poisson_lr_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Likelihood-ratio test of saturated against additive, with the chosen model."""
    return lr_test(_cells(spark, tables_dir), alpha)


def fisher_exact_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided Fisher exact p-value and sample odds ratio of the 2x2 counts."""
    return fisher_test(spark, _cells(spark, tables_dir))


def fisher_conditional_odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional maximum-likelihood odds ratio with its exact 95% interval."""
    return fisher_odds_ratio(spark, _cells(spark, tables_dir))


def incidence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident cancers per 100,000 person-years per study group and overall."""
    return incidence(at_risk_cohort(spark, tables_dir))


def cohort_poisson_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-time Poisson regression of incident cancer on group, sex and age."""
    return person_time_regression(at_risk_cohort(spark, tables_dir))


def association_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study in one row: cells, both fits, both tests and the chosen model."""
    return report(spark, at_risk_cohort(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------------------


_FITTED_CTE = f"""
WITH cells AS ({_CELLS_SQL}),
m AS (
  SELECT cln, can, y, sum(y) OVER () AS n,
         sum(y) OVER (PARTITION BY cln) * sum(y) OVER (PARTITION BY can) / sum(y) OVER () AS additive
  FROM cells
), f AS (
  SELECT 'saturated' AS model, cln, can, y, n, CAST(y AS DOUBLE) AS fitted FROM m
  UNION ALL SELECT 'additive', cln, can, y, n, additive FROM m
), d AS (
  SELECT *, 2 * ((CASE WHEN y > 0 THEN y * ln(y / fitted) ELSE 0 END) - (y - fitted)) AS dev,
         2 * ((CASE WHEN y > 0 THEN y * ln(y / (n / 4)) ELSE 0 END) - (y - n / 4)) AS null_dev,
         (CASE WHEN y > 0 THEN y * ln(fitted) ELSE 0 END) - fitted - lgamma(y + 1) AS ll
  FROM f
)
"""

POISSON_DEVIANCE_RESIDUALS_SQL = _FITTED_CTE + """
SELECT model, cln, can, y, fitted, sign(y - fitted) * sqrt(greatest(dev, 0)) AS deviance_residual FROM d
"""

POISSON_MODEL_SUMMARY_SQL = _FITTED_CTE + """
SELECT model, CAST(CASE model WHEN 'saturated' THEN 4 ELSE 3 END AS INTEGER) AS parameters,
       sum(null_dev) AS null_deviance, 3 AS null_df, sum(dev) AS residual_deviance,
       CAST(4 - CASE model WHEN 'saturated' THEN 4 ELSE 3 END AS INTEGER) AS residual_df,
       sum(ll) AS log_likelihood,
       -2 * sum(ll) + 2 * CASE model WHEN 'saturated' THEN 4 ELSE 3 END AS aic
FROM d GROUP BY model
"""

INCIDENCE_RATE_SQL = _CLEAN_PATIENTS_CTE + """
, g AS (
  SELECT pt_group_ted AS grp, count(*) AS patients, count(*) FILTER (WHERE cancer = 'incident') AS cases,
         sum(months_followup / 12) AS person_years FROM at_risk GROUP BY 1
  UNION ALL
  SELECT 'ALL', count(*), count(*) FILTER (WHERE cancer = 'incident'), coalesce(sum(months_followup / 12), 0)
  FROM at_risk
)
SELECT grp, patients, cases, person_years,
       CASE WHEN person_years <> 0 THEN cases / person_years * 100000 END AS rate_per_100k
FROM g
"""

FISHER_EXACT_TEST_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
t AS (
  SELECT sum(y) FILTER (WHERE cln = 'No' AND can = 'No') AS a, sum(y) FILTER (WHERE cln = 'No' AND can = 'Yes') AS b,
         sum(y) FILTER (WHERE cln = 'Yes' AND can = 'No') AS c, sum(y) FILTER (WHERE cln = 'Yes' AND can = 'Yes') AS d
  FROM cells
), p AS (SELECT a, b, c, d, a + b AS r1, c + d AS r2, a + c AS k1, a + b + c + d AS n FROM t),
s AS (
  SELECT p.*, x,
         lgamma(r1 + 1) - lgamma(x + 1) - lgamma(r1 - x + 1)
         + lgamma(r2 + 1) - lgamma(k1 - x + 1) - lgamma(r2 - k1 + x + 1)
         - (lgamma(n + 1) - lgamma(k1 + 1) - lgamma(n - k1 + 1)) AS lw
  FROM p, range(CAST(greatest(0, k1 - r2) AS BIGINT), CAST(least(k1, r1) + 1 AS BIGINT)) r(x)
)
SELECT sum(exp(lw)) FILTER (WHERE lw <= (SELECT lw FROM s WHERE x = a) + ln(1 + 1e-7)) AS p_value,
       CASE WHEN any_value(b) * any_value(c) <> 0
            THEN CAST(any_value(a) * any_value(d) AS DOUBLE) / (any_value(b) * any_value(c)) END AS sample_odds_ratio
FROM s
"""
