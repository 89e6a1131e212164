"""Influence against a plain matrix version; posts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postwave.operators.influence import retweet_influence
from postwave.operators.retweets import post_reach
from postwave.schemas import EXTENDED_POST


def retweets(spark, rows):
    posts = [(i, "t", user, "n", followers, "en", author is not None, author or -1, post, 0)
             for i, (user, followers, author, post) in enumerate(rows)]
    return spark.createDataFrame(posts, EXTENDED_POST)


@pytest.mark.parametrize(("rounds", "damping"), [(20, 0.85), (1, 0.5), (0, 0.85)])
def test_influence_equals_matrix_rounds(spark, rounds, damping):
    chosen = random.Random(8)
    links = [(chosen.randrange(30), chosen.choice([3, 3, 3, *range(20, 60)])) for _ in range(300)] + [(5, 5), (5, 5)]
    rows = [(u, 1, v, 9) for u, v in links] + [(99, 1, None, -1)]
    accounts = sorted({a for link in links for a in link})
    weight = np.zeros((len(accounts), len(accounts)))
    for u, v in links:
        weight[accounts.index(u), accounts.index(v)] += 1
    given = weight.sum(1)
    want = np.full(len(accounts), 1 / len(accounts))
    for _ in range(rounds):
        passed = (want[given > 0] / given[given > 0]) @ weight[given > 0]
        want = (1 - damping) / len(accounts) + damping * (passed + want[given == 0].sum() / len(accounts))
    got = {r.user_id: (r.influence, r.retweets) for r in retweet_influence(retweets(spark, rows), rounds, damping).collect()}
    assert sorted(got) == accounts
    assert [got[a][0] for a in accounts] == pytest.approx(want.tolist(), abs=1e-12)
    assert [got[a][1] for a in accounts] == weight.sum(0).tolist()
    assert sum(i for i, _ in got.values()) == pytest.approx(1)


def test_no_retweets_have_no_influence(spark):
    assert retweet_influence(retweets(spark, [(1, 1, None, -1)])).count() == 0


def test_reach_counts_an_account_once_with_its_most_followers(spark):
    rows = [(1, 10, 7, 70), (1, 30, 7, 70), (1, 30, 7, 70), (2, 2**62, 7, 70), (3, 2**62, 7, 70), (1, 5, 7, 71), (4, 1, None, -1)]
    got = {(r.retweeted_user_id, r.retweeted_tweet_id): (r.retweeters, int(r.reach)) for r in post_reach(retweets(spark, rows)).collect()}
    assert got == {(7, 70): (3, 2**63 + 30), (7, 71): (1, 5)}
