"""Ordering by count and top-k, globally and per group.

Ties are broken by the group keys in ascending order (strings by code
point), so every ranking is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(count: str, keys: list[str]):
    return [F.col(count).desc(), *[F.col(k).asc() for k in keys]]


def sort_by_count(df: DataFrame, keys: list[str], count: str = "count") -> DataFrame:
    """Global sort by ``count`` descending, then ``keys`` ascending."""
    return df.orderBy(*_order(count, keys))


def top_k(df: DataFrame, keys: list[str], k: int, count: str = "count", rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of :func:`sort_by_count` with a 1-based ``rank``.

    The limit is planned as ``TakeOrderedAndProject``: each task keeps its own
    best ``k`` rows and only those reach the final merge.  The rank is numbered
    over those ``k`` rows only.
    """
    best = df.orderBy(*_order(count, keys)).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*_order(count, keys))).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], keys: list[str], k: int,
                    count: str = "count", rank: str = "rank") -> DataFrame:
    """The best ``k`` rows of each group, ranked 1..k by ``count`` then ``keys``.

    Planned with a partial ``WindowGroupLimit`` before the shuffle, so a hot
    group sends at most ``k`` rows per task to its final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*_order(count, keys))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    first, *rest = dfs
    for df in rest:
        first = first.unionByName(df)
    return first
