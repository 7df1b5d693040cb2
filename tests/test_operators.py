"""Interval and relational operators against brute-force versions on small random input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sparkwell.operators.relational import latest_per_key, page, with_row_index

intervals = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.integers(-5, 40)),
                     min_size=0, max_size=25)


def test_latest_per_key_keeps_greatest(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, None), ("a", 2, "z")],
                               "k string, seq long, v string")
    assert sorted(map(tuple, latest_per_key(df, ["k"], "seq").collect())) == [("a", 3, "y"), ("b", 2, None)]


def test_row_index_and_page_agree_and_survive_repartitioning(spark):
    df = spark.range(0, 257).select((F.col("id") * 7919 % 257).alias("v")).repartition(13)
    idx = {r.v: r.row_index for r in with_row_index(df, [F.col("v").desc()]).collect()}
    assert sorted(idx.values()) == list(range(257)) and idx[256] == 0
    p3 = page(df, [F.col("v").desc()], number=3, size=20).collect()
    assert [(r.row_index, r.v) for r in p3] == [(i, 256 - i) for i in range(40, 60)]
    for number in (3, 13, 14):  # further on than the first 50 rows, over the end, and beyond it
        deep = page(df, [F.col("v").desc()], number=number, size=20, first_rows=50).collect()
        rows = range((number - 1) * 20, min(number * 20, 257))
        assert sorted((r.row_index, r.v) for r in deep) == [(i, 256 - i) for i in rows]


runs = st.lists(st.tuples(st.sampled_from([(0, 100), (0, 50)]), st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float)),
                          st.integers(0, 40), st.integers(-2, 25)), min_size=1, max_size=20)


@settings(max_examples=12, deadline=None)
@given(starts=st.lists(st.tuples(st.sampled_from(["V", "W"]), st.integers(0, 200)), min_size=1, max_size=25),
       window=st.sampled_from([5, 30, 3600]))
def test_fault_recurrence_matches_brute_force(spark, starts, window):
    import datetime as dt
    from sparkwell.plans.faults import recurrence
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(i, vin, dt.date(2024, 1, 1), base + dt.timedelta(seconds=s), 1) for i, (vin, s) in enumerate(starts)]
    f = spark.createDataFrame(rows, "fault_id bigint, vin string, dt date, start_time timestamp_ntz, down_t bigint")
    got = {r.vin: (r.faults, r.recurring_faults) for r in recurrence(f, window_s=window).collect()}
    expected = {}
    for i, (vin, s) in enumerate(starts):
        recurs = any(v == vin and (t < s or (t == s and j < i)) and s - t <= window
                     for j, (v, t) in enumerate(starts))
        n, k = expected.get(vin, (0, 0))
        expected[vin] = (n + 1, k + int(recurs))
    assert got == expected
