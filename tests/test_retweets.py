"""Retweet counts per author and post, and the most-retweeted ranking."""

from __future__ import annotations

from postwave.operators import retweets

SCHEMA = ("tweet_id long, text string, user_id long, user_name string, followers_count long, language string, "
          "is_retweet boolean, retweeted_user_id long, retweeted_tweet_id long, timestamp_ms long")


def posts(spark, rows):
    full = [(i, text, 1, "u", 0, "en", rt, author, post, 0) for i, (text, rt, author, post) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_best_post_and_total(spark):
    # one author: post 1 with two texts twice each, post 2 with one text three times
    rows = [("RT a", True, 9, 1)] * 2 + [("RT a…", True, 9, 1)] * 2 + [("RT b", True, 9, 2)] * 3
    (best,) = retweets.top_post_per_user(retweets.retweets_per_post(posts(spark, rows))).collect()
    assert (best.retweeted_tweet_id, best.text, best.post_retweets, best.retweets) == (2, "RT b", 3, 7)


def test_ties_go_to_smaller_post_then_smaller_text(spark):
    rows = [("RT z", True, 9, 5), ("RT y", True, 9, 5), ("RT x", True, 9, 6)]
    (best,) = retweets.top_post_per_user(retweets.retweets_per_post(posts(spark, rows))).collect()
    assert (best.retweeted_tweet_id, best.text) == (5, "RT y")


def test_rank_order_and_fewer_authors(spark):
    rows = [("t", True, 3, 1)] * 2 + [("t", True, 1, 2)] * 2 + [("t", True, 2, 3)] * 5 + [("o", False, -1, -1)]
    ranked = retweets.most_retweeted(posts(spark, rows), k=10).orderBy("rank").collect()
    assert [(r["rank"], r.retweeted_user_id, r.retweets) for r in ranked] == [(1, 2, 5), (2, 1, 2), (3, 3, 2)]


def test_no_retweets_give_no_rows(spark):
    assert retweets.most_retweeted(posts(spark, [("o", False, -1, -1)])).count() == 0


def test_retweets_of_top_authors_carry_rank(spark):
    rows = [("t", True, 3, 1)] * 3 + [("t", True, 4, 2)]
    got = retweets.retweets_of_top_authors(posts(spark, rows), k=1).collect()
    assert len(got) == 3 and {r["rank"] for r in got} == {1} and {r.retweeted_user_id for r in got} == {3}


def test_delay_and_share_worked_out_by_hand(spark):
    # post 1 seen twice, retweeted twice; post 2 never retweeted; post 7 retweeted but absent
    rows = [(1, "a", 5, "u", 0, "en", False, -1, -1, 100), (1, "a", 5, "u", 0, "en", False, -1, -1, 90),
            (2, "b", 5, "u", 0, "es", False, -1, -1, 95), (3, "RT a", 6, "v", 0, "en", True, 5, 1, 120),
            (4, "RT a", 6, "v", 0, "en", True, 5, 1, 190), (8, "RT c", 6, "v", 0, "es", True, 9, 7, 200)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in retweets.retweet_delay(table).collect()] == [(1, 5, 90, 2, 30, 100)]
    assert {tuple(r) for r in retweets.retweet_share(table).collect()} == {("en", 4, 2, 2, 0.5), ("es", 2, 1, 1, 0.5)}
