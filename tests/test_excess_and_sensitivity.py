"""Excess faults and the sensitivity of the association, against reference SQL and plain Python."""

import random

import pytest

from sparkwell.plans import excess, sensitivity
from sparkwell.plans.cohort import cohort_contingency, patient_clean
from tests.conftest import assert_same_rows, check_against_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_reference_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(excess.fault_excess_vehicles(spark, d), excess.FAULT_EXCESS_VEHICLES_SQL, d)
    check_against_sql(sensitivity.cohort_sensitivity(spark, d).drop("p_value"), sensitivity.COHORT_SENSITIVITY_SQL, d)


def test_q_values_match_their_definition(spark):
    rng = random.Random(3)
    p = [rng.choice([0.0, 1.0, None, rng.random(), rng.random() ** 9]) for _ in range(400)]
    known = [x for x in p if x is not None]
    ratio = {x: len(known) * x / sum(y <= x for y in known) for x in known}
    expected = [(i, x, None if x is None else min(r for y, r in ratio.items() if y >= x)) for i, x in enumerate(p)]
    tests = spark.createDataFrame(list(enumerate(p)), "id long, p_value double").repartition(3)
    assert_same_rows(excess.with_q_value(tests).collect(), expected)
    assert excess.with_q_value(tests.limit(0)).count() == 0


def test_excess_stands_out_and_vehicles_never_awake_are_not_judged(spark):
    faults = spark.createDataFrame([(v,) for v in ["bad"] * 30 + ["good", "asleep"]], "vin string")
    cycles = spark.sql("""SELECT 1L AS seq, vin, timestamp_ntz'2024-01-01 08:00:00' AS start_time,
                          timestamp_ntz'2024-01-01 09:00:00' AS end_time, date'2024-01-01' AS dt
                          FROM VALUES ('bad'), ('good'), ('quiet') t(vin)""")
    found = {r.vin: r for r in excess.excess_of(faults, cycles).collect()}
    assert {v: r.excess for v, r in found.items()} == {"bad": True, "good": False, "quiet": False, "asleep": None}
    assert found["quiet"].p_value == 1 and found["asleep"].expected is None
    assert abs(sum(r.expected or 0 for r in found.values()) - 31) < 1e-9


def test_all_exclusions_give_the_study_cohort_and_no_patients_give_32_rows(spark, sf_dir):
    found = sensitivity.cohort_sensitivity(spark, sf_dir)
    strict = found.where("exposure = 'group' AND min_age AND no_history AND followup AND no_prevalent").first()
    cells = {(r.cln, r.can): r.y for r in cohort_contingency(spark, sf_dir).collect()}
    assert (strict.a, strict.b, strict.c, strict.d) == tuple(cells[x, y] for x in ("No", "Yes") for y in ("No", "Yes"))
    clean = patient_clean(spark, sf_dir).limit(0)
    empty = sensitivity.sensitivity(clean).collect()
    assert len(empty) == 32 and all((r.a, r.b, r.c, r.d, r.odds_ratio, r.p_value) == (0, 0, 0, 0, None, 1) for r in empty)
