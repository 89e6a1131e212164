"""Late records against a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from postwave.operators.lateness import duplicate_deliveries, late_posts
from postwave.schemas import STREAM_POST

T = dt.datetime(2025, 3, 14, 19, 0, 0)


def brute_force(rows, delay_s):
    late = []
    for tid, _, _, _, ts, rec in rows:
        earlier = [r[4] for r in rows if r[5] < rec]
        if earlier and ts < max(earlier) - dt.timedelta(seconds=delay_s):
            late.append((tid, int((max(earlier) - ts) / dt.timedelta(milliseconds=1))))
    return sorted(late)


def test_matches_brute_force_with_ties_and_skew(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        rec = T + dt.timedelta(seconds=rng.choice([rng.uniform(0, 4000), 100.0]), microseconds=0)
        ts = rec - dt.timedelta(seconds=rng.choice([0, 1, 30, 90, 300, 86400 * 2]))
        if i % 17 == 0:
            ts = rec + dt.timedelta(seconds=2)  # clock skew: event after arrival
        rows.append((i, "u", "en", None, ts, rec))
    rows += rows[:5]  # repeated deliveries
    got = sorted((r.tweet_id, r.behind_ms) for r in late_posts(spark.createDataFrame(rows, STREAM_POST), 60).collect())
    assert got == brute_force(rows, 60)


def test_first_arrivals_are_never_late(spark):
    rows = [(1, "u", "en", None, T, T), (2, "u", "en", None, T - dt.timedelta(hours=1), T)]
    assert late_posts(spark.createDataFrame(rows, STREAM_POST), 60).count() == 0


def test_repeated_deliveries_are_counted_with_their_spread(spark):
    # deliveries made up for the test: one id three times, one twice at the same instant, one once
    after = [(1, 5.0), (1, 0.0), (1, 2.5), (2, 1.0), (2, 1.0), (3, 0.0)]
    rows = [(i, "u", "en", None, T, T + dt.timedelta(seconds=s)) for i, s in after]
    got = {r.tweet_id: (r.copies, r.first_received_at, r.last_received_at, r.spread_ms)
           for r in duplicate_deliveries(spark.createDataFrame(rows, STREAM_POST)).collect()}
    one = T + dt.timedelta(seconds=1)
    assert got == {1: (3, T, T + dt.timedelta(seconds=5), 5000), 2: (2, one, one, 0)}
