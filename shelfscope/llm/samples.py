"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def hashed_below(key: str, share: float):
    """Whether a row's key hash falls in the lowest ``share`` of all hashes."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)) < int(BUCKETS * min(1.0, share))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of the key; all of them where there are fewer.

    The choice does not depend on partitioning, so retries and reruns fit the same model.
    """
    return df.where(hashed_below(key, rows / max(1, df.count())))


def sample_each_label(df: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """``sample_rows`` for each value of ``label``; the labels are counted on the driver."""
    chosen = F.lit(False)
    for value, n in df.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        chosen = chosen | ((F.col(label) == F.lit(value)) & hashed_below(key, rows_per_label / n))
    return df.where(chosen)
