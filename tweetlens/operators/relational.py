"""Reusable relational steps: counting, summing, ranking and stacking.

Every count is a ``groupBy`` whose partial aggregate runs before the shuffle, so a key that
holds a third of all rows costs one row per input partition on the wire, not a third of the
data. Rankings use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
followed by a merge of k rows per partition (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key, as a ``bigint`` column ``name``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Sum of ``value`` per key, as a ``bigint``; a key whose values are all 0 keeps 0."""
    return df.groupBy(key).agg(F.sum(F.col(value)).cast("bigint").alias(name))


def ranking_order(key: str, n: str = "n") -> list[Column]:
    """Count descending, ties by key ascending in code-point (UTF-8 byte) order."""
    return [F.col(n).desc(), F.col(key).asc()]


def sort_by_count(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    return counts.orderBy(*ranking_order(key, n))


def top_k(counts: DataFrame, key: str, k: int, n: str = "n") -> DataFrame:
    """The first ``k`` rows of :func:`sort_by_count`."""
    return counts.orderBy(*ranking_order(key, n)).limit(k)


def top_k_distinct_counts(counts: DataFrame, key: str, k: int = 10, n: str = "n") -> DataFrame:
    """The ``k`` highest distinct counts, one key each (the greatest key among those sharing
    the count), returned with the count ascending."""
    levels = counts.groupBy(n).agg(F.max(F.col(key)).alias(key))
    return levels.orderBy(F.col(n).desc()).limit(k).orderBy(F.col(n).asc()).select(key, n)


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without gaps.

    Spark plans a rank filter over a window as a per-partition group limit before the
    shuffle, so each group sends at most ``k`` rows per input partition."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number an already limited ranking 1..n in ``order`` (the input must be small)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def union_keyed(**inputs: DataFrame) -> DataFrame:
    """Stack inputs of one ``(key, value)`` shape, tagging each row with its input's name."""
    parts = [df.select(F.lit(name).alias("source"), "key", "value") for name, df in inputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
