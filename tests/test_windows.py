"""Tumbling and sliding windows, zero filling and expiry rows."""

from __future__ import annotations

import datetime as dt

from postwave.operators import windows

EPOCH = dt.datetime(2025, 3, 14, 19, 0, 0)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def frame(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, language_name string")


def starts(df):
    return sorted((r.window_start - EPOCH).total_seconds() for r in df.collect())


def test_post_at_60s_lies_in_three_sliding_windows(spark):
    counts = windows.sliding_language_counts(frame(spark, [(at(60), "English")]), 60, 20)
    ends = sorted((r.window_end - EPOCH).total_seconds() for r in counts.collect())
    assert ends == [80, 100, 120]


def test_window_bounds_are_start_inclusive_end_exclusive(spark):
    counts = windows.tumbling_count(frame(spark, [(at(0), "a"), (at(4.999999), "a"), (at(5), "a")]), 5)
    assert {(r.window_start - EPOCH).total_seconds(): r.posts for r in counts.collect()} == {0: 2, 5: 1}


def test_sliding_counts_sum_to_three_times_rows(spark):
    rows = [(at(s), "a") for s in (0, 1, 7, 13, 29, 44)]
    counts = windows.sliding_count(frame(spark, rows), 15, 5)
    assert sum(r.posts for r in counts.collect()) == 3 * len(rows)


def test_zero_fill_covers_the_span(spark):
    counts = windows.tumbling_count(frame(spark, [(at(0), "a"), (at(22), "a")]), 5)
    filled = windows.zero_fill_windows(counts, 5).collect()
    assert sorted(((r.window_start - EPOCH).total_seconds(), r.posts) for r in filled) == [
        (0, 1), (5, 0), (10, 0), (15, 0), (20, 1)
    ]


def test_expiry_keeps_reporting_zero_until_the_last_window(spark):
    rows = [(at(0), "English"), (at(100), "German")]
    counts = windows.sliding_language_counts(frame(spark, rows), 60, 20)
    full = windows.with_expiry_zeros(counts, 20).collect()
    english = sorted(((r.window_start - EPOCH).total_seconds(), r["count"]) for r in full if r.language_name == "English")
    german = sorted(((r.window_start - EPOCH).total_seconds(), r["count"]) for r in full if r.language_name == "German")
    assert english == [(-40, 1), (-20, 1), (0, 1), (20, 0), (40, 0), (60, 0), (80, 0), (100, 0)]
    assert german == [(60, 1), (80, 1), (100, 1)]
