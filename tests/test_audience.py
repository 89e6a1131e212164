"""Coordinated accounts and words of a moment against brute force; posts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from postwave.operators import coordination
from postwave.operators.coordination import coordinated_retweets
from postwave.operators.moments import moment_keywords
from postwave.schemas import EXTENDED_POST


def retweets(spark, rows):
    return spark.createDataFrame([(i, "t", user, "n", 1, "en", post > 0, 7, post, at) for i, (user, post, at) in enumerate(rows)], EXTENDED_POST)


def test_meetings_are_counted_where_they_are_found(spark):
    """A post's audience meets itself in as many ways as its square; none of these may be shuffled."""
    rows = [(user, post, 0) for user in range(30) for post in (1, 2)]
    got = coordinated_retweets(retweets(spark, rows))
    above, compared, _ = got._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert compared and "Exchange" not in above and "Join" not in above
    assert {tuple(r) for r in got.collect()} == {(a, b, 2, 2, 2, 2) for a, b in combinations(range(30), 2)}


@pytest.mark.parametrize("held", [1, 7, 10_000])
def test_meetings_in_blocks_equal_all_pairs(monkeypatch, held):
    monkeypatch.setattr(coordination, "HELD", held)
    rng = np.random.default_rng(held)
    sides = [(rng.integers(0, 8, 90) * 2 + side, rng.integers(0, 6, 90), rng.integers(-40, 40, 90)) for side in (0, 1)]
    one, two = (coordination.Retweets(*side, 6) for side in sides)
    rows = [list(zip(*(c.tolist() for c in side), strict=True)) for side in sides]
    met, both = defaultdict(set), defaultdict(set)
    for a, p, x in rows[0]:
        for b, q, y in rows[1]:
            if p == q:
                both[a, b].add(p)
                if abs(x - y) <= 3:
                    met[a, b].add(p)
    got = [(int(one.users[a]), int(two.users[b]), int(n), int(s)) for block in one.near(two, 3)
           for a, b, n, s in zip(*block, one.shared(two, *block[:2]), strict=True)]
    assert sorted(got) == sorted((*pair, len(posts), len(both[pair])) for pair, posts in met.items())


@pytest.mark.parametrize(("seconds", "min_posts"), [(10, 2), (0, 1), (3, 3)])
def test_coordinated_accounts_equal_all_pairs(spark, seconds, min_posts):
    rng = random.Random(seconds)
    rows = [(rng.randrange(12), rng.randrange(-1, 9), rng.choice([0, 1000, 3000]) + rng.randrange(-30, 30) * 1000) for _ in range(250)]
    rows += rows[:40] + [(50, 1, 0), (51, 1, 10_000), (50, 2, -5), (51, 2, 9_995), (52, 2, 9_996), (52, 1, 10_001), (50, 3, 2**63 - 1), (51, 3, -2**63)]
    times = defaultdict(lambda: defaultdict(set))
    for user, post, at in rows:
        if post > 0:
            times[user][post].add(at)
    want = set()
    for a, b in combinations(sorted(times), 2):
        shared = times[a].keys() & times[b].keys()
        together = sum(any(abs(x - y) <= 1000 * seconds for x in times[a][p] for y in times[b][p]) for p in shared)
        if together >= min_posts:
            want.add((a, b, together, len(shared), len(times[a]), len(times[b])))
    got = [tuple(r) for r in coordinated_retweets(retweets(spark, rows), seconds, min_posts).collect()]
    assert len(got) == len(want) and set(got) == want


def test_words_of_a_moment_equal_a_plain_count(spark):
    rng = random.Random(5)
    rows = [(rng.choice([-1, 0, 299_999, 300_000, 900_000]), " ".join(rng.choices(["a", "B", "b", "c", "goal", "é"], k=rng.randrange(4)))) for _ in range(80)]
    rows += [(300_000, "Goal goal now")] * 3
    posts = spark.createDataFrame([(i, t, 1, "n", 1, "en", False, -1, -1, at) for i, (at, t) in enumerate(rows)]
                                  + [(1, "goal", 1, "n", 1, "es", False, -1, -1, 0), (2, "goal", 1, "n", 1, "en", False, -1, -1, 2**62)], EXTENDED_POST)
    sets = [(at // 300_000, set(t.lower().split())) for at, t in rows]
    want = []
    for window in {w for w, _ in sets}:
        scored = []
        for word in set().union(*(s for _, s in sets)):
            cells = [[sum((w == window) == i and (word in s) == j for w, s in sets) for j in (True, False)] for i in (True, False)]
            (both, rest), _ = cells
            total = sum(c[0] for c in cells)
            if not both * len(sets) > total * (both + rest):
                continue
            score = 2 * sum(cells[i][j] * math.log(cells[i][j] * len(sets) / (sum(cells[i]) * (cells[0][j] + cells[1][j])))
                            for i in (0, 1) for j in (0, 1) if cells[i][j])
            scored.append((-round(score, 9), word, both, total))
        want += [(window * 300, rank, word, both, total, pytest.approx(-less, abs=1e-8))
                 for rank, (less, word, both, total) in enumerate(sorted(scored)[:3], 1)]
    got = moment_keywords(posts, "en", 3).selectExpr("unix_seconds(window_start)", "rank", "word", "posts", "total_posts", "score").collect()
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda r: r[:2])
    assert moment_keywords(posts, "xx").count() == 0
