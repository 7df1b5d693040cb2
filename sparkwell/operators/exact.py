"""Exact conditional inference for a 2x2 table on a distributed support.

With all margins of a 2x2 table fixed, the top-left count X follows a (noncentral)
hypergeometric law over an integer support. The support is generated with
``spark.range`` (so it is split over tasks however wide it is), its log weights are
column expressions, and every quantity needed -- the two-sided p-value, the
conditional mean and tail probabilities under an odds ratio -- is a sum over the
support computed by one aggregation. Root finding for the conditional maximum
likelihood estimate and its exact interval refines a bracket on the log odds ratio:
each round evaluates a grid of candidate values for all three roots in one job and
keeps the grid cell where the target changes sign, then interpolates linearly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.functions.tails import log_gamma

# Relative tolerance when comparing point probabilities for the two-sided p-value.
P_VALUE_REL_TOL = 1e-7
# Values of a table's support that one row stands for while the tables are dealt to the tasks.
SUPPORT_CHUNK = 10_000


@dataclass(frozen=True)
class Table2x2:
    """Counts a = (row 1, col 1), b = (row 1, col 2), c = (row 2, col 1), d = (row 2, col 2)."""
    a: int
    b: int
    c: int
    d: int

    @property
    def row1(self) -> int:
        return self.a + self.b

    @property
    def row2(self) -> int:
        return self.c + self.d

    @property
    def col1(self) -> int:
        return self.a + self.c

    @property
    def n(self) -> int:
        return self.a + self.b + self.c + self.d

    @property
    def support(self) -> tuple[int, int]:
        return max(0, self.col1 - self.row2), min(self.col1, self.row1)


def _lchoose_py(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def _lchoose(n, k):
    return log_gamma(n + F.lit(1)) - log_gamma(k + F.lit(1)) - log_gamma(n - k + F.lit(1))


def support_frame(spark: SparkSession, t: Table2x2) -> DataFrame:
    """``(x, lw)``: each support value and its central hypergeometric log probability."""
    lo, hi = t.support
    x = F.col("id")
    lw = (_lchoose(F.lit(t.row1).cast("double"), x.cast("double"))
          + _lchoose(F.lit(t.row2).cast("double"), (F.lit(t.col1) - x).cast("double"))
          - F.lit(_lchoose_py(t.n, t.col1)))
    return spark.range(lo, hi + 1).select(x.alias("x"), lw.alias("lw"))


def _log_weight_py(t: Table2x2, x: int) -> float:
    return _lchoose_py(t.row1, x) + _lchoose_py(t.row2, t.col1 - x) - _lchoose_py(t.n, t.col1)


def _mode(t: Table2x2, theta: float) -> int:
    """Mode of the noncentral law at log odds ``theta``: the first x whose successor is
    less likely (the ratio of neighbouring probabilities decreases in x)."""
    lo, hi = t.support
    psi = math.exp(theta)

    def next_is_smaller(x: int) -> bool:
        return psi * (t.row1 - x) * (t.col1 - x) <= (x + 1) * (t.row2 - t.col1 + x + 1)

    left, right = lo, hi
    while left < right:
        mid = (left + right) // 2
        if next_is_smaller(mid):
            right = mid
        else:
            left = mid + 1
    return left


def _shift(t: Table2x2, theta: float) -> float:
    m = _mode(t, theta)
    return _log_weight_py(t, m) + m * theta


_KINDS = {"mean": 0, "upper": 1, "lower": 2}


def tilted_moments(support: DataFrame, t: Table2x2, requests: list[tuple[float, str]]) -> list[float]:
    """Under each requested log odds ratio, one moment of X, all in one job.

    ``kind`` is ``'mean'`` (E[X]), ``'upper'`` (P(X >= a)) or ``'lower'`` (P(X <= a)).
    Each support row is evaluated under every request (a fixed, small grid), and one
    aggregation per request index sums the weights, combining partially per task.
    Weights are scaled by their largest term (found analytically at the mode), so no
    term overflows whatever the odds ratio.
    """
    thetas = np.array([float(theta) for theta, _ in requests])
    shifts = np.array([_shift(t, theta) for theta, _ in requests])
    kinds = np.array([_KINDS[kind] for _, kind in requests], dtype=np.int32)
    x = F.col("x")
    rows = (support.select("x", "lw", F.posexplode(F.lit(thetas)).alias("i", "theta"))
                   .withColumn("shift", F.element_at(F.lit(shifts), F.col("i") + 1))
                   .withColumn("kind", F.element_at(F.lit(kinds), F.col("i") + 1)))
    w = F.exp(F.col("lw") + x * F.col("theta") - F.col("shift"))
    g = (F.when(F.col("kind") == 0, w * x)
          .when(F.col("kind") == 1, F.when(x >= t.a, w).otherwise(0.0))
          .otherwise(F.when(x <= t.a, w).otherwise(0.0)))
    sums = {r.i: r.g / r.s for r in rows.groupBy("i").agg(F.sum(w).alias("s"), F.sum(g).alias("g")).collect()}
    return [sums[i] for i in range(len(requests))]


def fisher_p_value(support: DataFrame, t: Table2x2) -> float:
    """Two-sided p: total probability of tables no more likely than the observed one."""
    # The observed table's weight comes from the same column, so that rounding can't exclude it.
    cut = support.where(F.col("x") == t.a).first()["lw"] + math.log1p(P_VALUE_REL_TOL)
    return support.agg(F.sum(F.when(F.col("lw") <= F.lit(cut), F.exp("lw")).otherwise(0.0))).first()[0]


def conditional_odds_ratio(support: DataFrame, t: Table2x2, conf_level: float = 0.95,
                           points: int = 64, rounds: int = 4
                           ) -> tuple[float | None, float | None, float | None]:
    """Conditional maximum-likelihood odds ratio and its exact two-sided interval.

    Estimate: the odds ratio whose conditional mean of X equals ``a`` (0 when ``a`` is
    the smallest possible value, None when the largest). Lower limit: P(X >= a) equals
    ``(1 - conf_level) / 2``; upper limit: P(X <= a) equals it.
    """
    lo, hi = t.support
    alpha = (1.0 - conf_level) / 2.0
    # Neighbouring tables' weights differ by a factor of n squared at most, so beyond this log odds
    # ratio nearly all probability lies at an end of the support, and no root is left.
    bound = 2.0 * math.log(t.n + 1.0) - math.log(alpha) + 1.0
    # Each root: the moment it needs and the increasing function of theta to zero.
    targets = {
        "mle": ("mean", lambda v: v - t.a),
        "low": ("upper", lambda v: v - alpha),
        "high": ("lower", lambda v: alpha - v),
    }
    active = dict(targets)
    fixed: dict[str, float | None] = {}
    if t.a == lo:
        fixed["mle"], fixed["low"] = 0.0, 0.0
    if t.a == hi:
        fixed["mle"], fixed["high"] = None, None
    if lo == hi:
        return (None, None, None)
    for k in fixed:
        active.pop(k)
    state = {k: (-bound, bound, 0.0, 0.0) for k in active}
    for _ in range(rounds if active else 0):
        grids = {k: [b0 + (b1 - b0) * j / (points - 1) for j in range(points)]
                 for k, (b0, b1, _v0, _v1) in state.items()}
        moments = tilted_moments(support, t, [(th, active[k][0]) for k in active for th in grids[k]])
        for i, (k, (_kind, f)) in enumerate(active.items()):
            vals = [f(v) for v in moments[i * points:(i + 1) * points]]
            j = next((j for j in range(points - 1) if vals[j] <= 0 <= vals[j + 1]),
                     0 if vals[0] > 0 else points - 2)
            state[k] = (grids[k][j], grids[k][j + 1], vals[j], vals[j + 1])
    out: dict[str, float | None] = dict(fixed)
    for k, (b0, b1, v0, v1) in state.items():
        theta = b0 + (b1 - b0) * (-v0) / (v1 - v0) if v1 != v0 else (b0 + b1) / 2.0
        out[k] = math.exp(min(max(theta, b0), b1))
    return out["mle"], out["low"], out["high"]


def with_fisher_p_value(tables: DataFrame, name: str = "p_value") -> DataFrame:
    """Add the two-sided exact p-value of each row's 2x2 table ``a, b, c, d``; the rows differ.

    All tables are tested in one plan. A table's support is dealt to the tasks in chunks, so
    that a wide one does not stay with the task that counted it, and its weights are summed
    per task before they meet. Weights are taken relative to the likeliest table: they never
    overflow, and the p-value never exceeds 1.
    """
    a, b, c, d, x, first, last = (F.col(n) for n in ("a", "b", "c", "d", "_x", "_first", "_last"))

    def log_weight(top_left) -> Column:
        return -(log_gamma(top_left + 1) + log_gamma(a + b - top_left + 1) + log_gamma(a + c - top_left + 1)
                 + log_gamma(d - a + top_left + 1))
    likeliest = F.least(F.floor((a + b + 1.0) * (a + c + 1.0) / (a + b + c + d + 2.0)), last)
    chunks = (tables.withColumns({"_first": F.greatest(F.lit(0), a - d), "_last": F.least(a + b, a + c)})
                    .withColumns({"_cut": log_weight(a) + math.log1p(P_VALUE_REL_TOL),
                                  "_peak": log_weight(F.greatest(likeliest, first)),
                                  "_from": F.explode(F.sequence(first, last, F.lit(SUPPORT_CHUNK).cast("long")))}))
    tasks = int(tables.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (chunks.repartition(tasks, *tables.columns, "_from")
                    .withColumn("_x", F.explode(F.sequence("_from", F.least(F.col("_from") + SUPPORT_CHUNK - 1, last))))
                    .withColumn("_lw", log_weight(x)))
    weight = F.exp(F.col("_lw") - F.col("_peak"))
    return points.groupBy(*tables.columns).agg(
        (F.sum(F.when(F.col("_lw") <= F.col("_cut"), weight)) / F.sum(weight)).alias(name))
