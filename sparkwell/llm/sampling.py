"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(col: str | Column, salt: int = 0) -> Column:
    """A number in [0, 1) that depends on the value alone, not on partitions or order."""
    return F.pmod(F.xxhash64(F.lit(salt), col), F.lit(1 << 40)) / float(1 << 40)


def sample_by_class(rows: DataFrame, label: str, key: str, size: int) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each value of ``label``, all if there are fewer, chosen by a hash of ``key``.

    Also returns the number of rows of each value. Rows with a null label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(size / count)).otherwise(share)
    return labelled.where(unit_hash(key) < share), counts
