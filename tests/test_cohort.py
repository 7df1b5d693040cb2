import math

import numpy as np
import pytest

from sparkwell.plans import association as A
from sparkwell.plans import cohort as C
from tests.conftest import check_against_sql

JOBS_WITH_SQL = [
    (C.patient_clean, C.PATIENT_CLEAN_SQL),
    (C.negative_cohort, C.NEGATIVE_COHORT_SQL),
    (C.positive_cohort, C.POSITIVE_COHORT_SQL),
    (C.at_risk_cohort, C.AT_RISK_COHORT_SQL),
    (C.cohort_summary, C.COHORT_SUMMARY_SQL),
    (C.cohort_contingency, C.COHORT_CONTINGENCY_SQL),
    (C.cohort_factor_levels, C.COHORT_FACTOR_LEVELS_SQL),
    (C.patient_correction_rejects, C.PATIENT_CORRECTION_REJECTS_SQL),
    (C.patient_frequency_table, C.PATIENT_FREQUENCY_TABLE_SQL),
    (C.patient_profile, C.PATIENT_PROFILE_SQL),
    (A.poisson_model_summary, A.POISSON_MODEL_SUMMARY_SQL),
    (A.poisson_deviance_residuals, A.POISSON_DEVIANCE_RESIDUALS_SQL),
    (A.incidence_rate, A.INCIDENCE_RATE_SQL),
    (A.fisher_exact_test, A.FISHER_EXACT_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cohort_jobs_match_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(job(spark, d), sql, d, rel=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def published_cells(spark):
    # The 2x2 counts of the original study report.
    return spark.createDataFrame([("No", "No", 584), ("No", "Yes", 10), ("Yes", "No", 879), ("Yes", "Yes", 6)],
                                 "cln string, can string, y bigint")


def _close(x, y, tol=5e-6):
    return math.isclose(x, y, rel_tol=tol, abs_tol=tol)


def test_saturated_and_additive_fits(published_cells):
    sat = {r.term: r for r in A.saturated_fit(published_cells).collect()}
    assert _close(sat["(Intercept)"].estimate, 6.369901) and _close(sat["clnYes"].estimate, 0.408884)
    assert _close(sat["canYes"].estimate, -4.067316) and _close(sat["clnYes:canYes"].estimate, -0.919710)
    assert _close(sat["clnYes:canYes"].p_value, 0.076466)
    add = {r.term: r for r in A.additive_fit(published_cells).collect()}
    assert _close(add["(Intercept)"].estimate, 6.376002) and _close(add["(Intercept)"].std_error, 0.041121)
    assert _close(add["clnYes"].std_error, 0.053042) and _close(add["canYes"].estimate, -4.515656)


def test_model_comparison(published_cells):
    summ = {r.model: r for r in A.model_summary(published_cells).collect()}
    assert _close(summ["saturated"].null_deviance, 1934.558447)
    assert _close(summ["additive"].residual_deviance, 3.273581)
    assert _close(summ["saturated"].aic, 32.639427) and _close(summ["additive"].aic, 33.913008)
    lrt = A.lr_test(published_cells).first()
    assert _close(lrt.chisq, 3.273581) and _close(lrt.p_value, 0.070404) and lrt.chosen_model == "additive"
    drop = {r.term: r for r in A.drop_terms(published_cells).collect()}
    assert drop["<none>"].lrt is None and _close(drop["cln:can"].p_value, 0.070404)


def test_fisher(spark, published_cells):
    f = A.fisher_test(spark, published_cells).first()
    assert _close(f.p_value, 0.076229) and _close(f.sample_odds_ratio, 0.398635)
    o = A.fisher_odds_ratio(spark, published_cells).first()
    assert _close(o.odds_ratio, 0.398889) and _close(o.conf_low, 0.118479) and _close(o.conf_high, 1.219016)


def test_zero_cell_gives_null_saturated_fit(spark):
    cells = spark.createDataFrame([("No", "No", 5), ("No", "Yes", 0), ("Yes", "No", 7), ("Yes", "Yes", 2)],
                                  "cln string, can string, y bigint")
    assert all(r.estimate is None for r in A.saturated_fit(cells).collect())
    o = A.fisher_odds_ratio(spark, cells).first()
    assert o.odds_ratio is None and o.conf_high is None and o.conf_low > 0


def test_cohorts_are_disjoint(spark, odd_dir):
    neg = {r.pt_id for r in C.negative_cohort(spark, odd_dir).collect()}
    pos = {r.pt_id for r in C.positive_cohort(spark, odd_dir).collect()}
    assert neg and not (neg & pos)


def test_poisson_regression_matches_newton_raphson(spark, sf_dir):
    cohort = C.at_risk_cohort(spark, sf_dir)
    got = {r.term: r for r in A.cohort_poisson_regression(spark, sf_dir).collect()}
    rows = [r for r in cohort.collect() if r.sex in ("F", "M") and r.age_baseline is not None
            and r.months_followup and r.months_followup > 0]
    X = np.array([[1.0, r.pt_group_ted == "C", r.sex == "M", r.age_baseline] for r in rows], dtype=float)
    y = np.array([r.cancer == "incident" for r in rows], dtype=float)
    off = np.log(np.array([r.months_followup for r in rows]) / 12.0)
    beta = np.zeros(4)
    beta[0] = math.log(y.sum() / np.exp(off).sum())
    for _ in range(100):
        mu = np.exp(X @ beta + off)
        step = np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    cov = np.linalg.inv(X.T @ (X * np.exp(X @ beta + off)[:, None]))
    for i, term in enumerate(["(Intercept)", "clnYes", "sexM", "age_baseline"]):
        assert math.isclose(got[term].estimate, beta[i], rel_tol=1e-5, abs_tol=1e-6)
        assert math.isclose(got[term].std_error, math.sqrt(cov[i, i]), rel_tol=1e-4)


def test_association_report_runs(spark, sf_dir):
    r = A.association_report(spark, sf_dir).first()
    assert r.patients == r.a + r.b + r.c + r.d and r.chosen_model in ("additive", "saturated")


def test_corrections_can_clear_and_patch(spark):
    pts = spark.createDataFrame([(1, "f", 50, "0", "1", "2", "C", "12", None, "s", None),
                                 (2, "M,", 30, "1", "0", "6", "NC", "47L", None, "s", "café")],
                                ", ".join(f"{c} {t}" for c, t in [
                                    ("pt_id", "bigint"), ("sex", "string"), ("age_baseline", "bigint"),
                                    ("family_history_crc", "string"), ("death_status", "string"),
                                    ("indication_clnscpy", "string"), ("pt_group_ted", "string"),
                                    ("months_followup", "string"), ("enrol_date", "date"), ("site", "string"),
                                    ("note", "string")]))
    cor = spark.createDataFrame([(1, "months_followup", None, 1), (2, "age_baseline", "41", 2),
                                 (2, "age_baseline", "4x", 1), (9, "sex", "F", 3), (1, "bogus", "x", 4)],
                                "pt_id bigint, column_name string, new_value string, patch_seq bigint")
    lists = spark.createDataFrame([(1, "cancer", "prevalent", 1), (1, "cancer", "incident", 2),
                                   (2, "died_cancer", "died from crc", 1)],
                                  "pt_id bigint, target string, label string, priority int")
    out = {r.pt_id: r for r in C.clean_patients(pts, lists, cor).collect()}
    assert out[1].months_followup is None and out[1].sex == "F" and out[1].cancer == "incident"
    assert out[2].age_baseline == 41 and out[2].sex == "M" and out[2].months_followup is None
    assert out[2].indication_clnscpy == "6" and out[2].died_cancer == "died from crc" and out[2].cancer == "no cancer"
    rej = {(r.pt_id, r.patch_seq): r.reason for r in C.correction_rejects(pts, cor).collect()}
    assert rej == {(2, 1): "superseded", (9, 3): "unknown_patient", (1, 4): "unknown_column"}


def test_label_corrections_apply_after_recoding(spark, sf_dir):
    pts = spark.read.parquet(f"{sf_dir}/patients.parquet")
    lists = spark.read.parquet(f"{sf_dir}/outcome_lists.parquet")
    none = spark.createDataFrame([], "pt_id bigint, column_name string, new_value string, patch_seq bigint")
    first = pts.orderBy("pt_id").first().pt_id
    # a made-up label fix: written against the recoded label, so it must not be recoded again
    late = spark.createDataFrame([(first, "family_history_crc", "0", 1)],
                                 "pt_id bigint, column_name string, new_value string, patch_seq bigint")
    out = C.clean_patients(pts, lists, none, late).filter(f"pt_id = {first}").first()
    assert out.family_history_crc == "0"
