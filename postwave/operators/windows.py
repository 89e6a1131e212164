"""Tumbling and sliding time windows over post streams and tables.

Windows are aligned to the epoch, include their start and exclude their end.
The same functions serve batch tables and streaming DataFrames; streaming
jobs in :mod:`postwave.streaming` add checkpointing around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def time_window(time_col: str, size_s: int, slide_s: int | None = None) -> Column:
    """The window struct of a row: tumbling when ``slide_s`` is omitted."""
    if slide_s is None or slide_s == size_s:
        return F.window(time_col, _seconds(size_s))
    return F.window(time_col, _seconds(size_s), _seconds(slide_s))


def windowed_counts(df: DataFrame, time_col: str, size_s: int, slide_s: int | None = None,
                    keys: list[str] | None = None, count: str = "count") -> DataFrame:
    """Rows per (window, keys): ``window_start``, ``window_end``, keys, ``count``.

    A row lies in ``size_s / slide_s`` sliding windows.  Windows without rows
    give no row.
    """
    keys = keys or []
    return (
        df.groupBy(time_window(time_col, size_s, slide_s).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            count,
        )
    )


def tumbling_count(posts: DataFrame, size_s: int = 5, time_col: str = "ts") -> DataFrame:
    """Total posts per tumbling window: ``window_start``, ``window_end``, ``posts``."""
    return windowed_counts(posts, time_col, size_s, count="posts")


def sliding_count(posts: DataFrame, size_s: int = 15, slide_s: int = 5, time_col: str = "ts") -> DataFrame:
    """Total posts per sliding window: ``window_start``, ``window_end``, ``posts``."""
    return windowed_counts(posts, time_col, size_s, slide_s, count="posts")


def tumbling_language_counts(joined: DataFrame, size_s: int = 20, time_col: str = "ts") -> DataFrame:
    """Posts per language name in each tumbling window."""
    return windowed_counts(joined, time_col, size_s, keys=["language_name"])


def sliding_language_counts(joined: DataFrame, size_s: int = 60, slide_s: int = 20,
                            time_col: str = "ts") -> DataFrame:
    """Posts per language name in each sliding window."""
    return windowed_counts(joined, time_col, size_s, slide_s, keys=["language_name"])


def zero_fill_windows(counts: DataFrame, size_s: int, count: str = "posts") -> DataFrame:
    """Add ``count = 0`` rows for empty tumbling windows between the first and last.

    The window grid is generated with ``spark.range`` over the span (one
    number per window, spread over tasks) and merged with the counts by a
    union and a sum, which shuffles once and needs no join.
    """
    spark = counts.sparkSession
    span = counts.agg(
        F.min(F.unix_micros("window_start")).alias("first"),
        F.max(F.unix_micros("window_start")).alias("last"),
    ).first()
    if span is None or span["first"] is None:
        return counts.select("window_start", "window_end", count)
    step = int(size_s) * 1_000_000
    n_windows = (span["last"] - span["first"]) // step + 1
    grid = spark.range(0, n_windows).select(
        F.timestamp_micros(F.lit(span["first"]) + F.col("id") * F.lit(step)).alias("window_start"),
        F.lit(0).cast("bigint").alias(count),
    )
    merged = counts.select("window_start", F.col(count).cast("bigint").alias(count)).unionByName(grid)
    return (
        merged.groupBy("window_start").agg(F.sum(count).cast("bigint").alias(count))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {int(size_s)} SECONDS")).alias("window_end"),
            count,
        )
    )


def with_expiry_zeros(counts: DataFrame, slide_s: int, key: str = "language_name",
                      count: str = "count") -> DataFrame:
    """Keep reporting a key with ``count = 0`` after it leaves the windows.

    For each key, one row for every window start from its first window to
    the last window of any key (stepping by ``slide_s``); windows where the
    key has no rows get zero.  The number of keys is that of the language
    lookup, and each key's windows are generated from its own row.
    """
    span = counts.agg(
        F.max(F.unix_micros("window_start")).alias("last"),
        F.max(F.unix_micros("window_end") - F.unix_micros("window_start")).alias("length"),
    ).first()
    if span is None or span["last"] is None:
        return counts.select("window_start", "window_end", key, count)
    length = span["length"]
    step = int(slide_s) * 1_000_000
    firsts = counts.groupBy(key).agg(F.min(F.unix_micros("window_start")).alias("first"))
    grid = firsts.select(
        key,
        F.explode(F.sequence(F.col("first"), F.lit(span["last"]), F.lit(step))).alias("start_us"),
    ).select(key, F.timestamp_micros("start_us").alias("window_start"), F.lit(0).cast("bigint").alias(count))
    merged = counts.select("window_start", key, F.col(count).cast("bigint").alias(count)).unionByName(grid)
    return (
        merged.groupBy("window_start", key).agg(F.sum(count).cast("bigint").alias(count))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
            key,
            count,
        )
    )


def top_k_per_window(counts: DataFrame, k: int, key: str = "language_name", count: str = "count") -> DataFrame:
    """Rank each window on its own: the ``k`` keys with the highest count, ties by key.

    ``counts`` has ``window_start, window_end, <key>, <count>``; the result
    adds ``rank`` (1..k).  Each window is ranked in its own group with a
    partial limit before the shuffle.
    """
    from postwave.operators.ranking import top_k_per_group

    ranked = top_k_per_group(counts, ["window_start"], [key], k, count=count)
    return ranked.select("window_start", "window_end", "rank", key, count)
