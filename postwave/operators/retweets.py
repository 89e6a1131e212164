"""Retweet counts per author and per post, and the most-retweeted authors.

Everything is one lazy plan: retweets are counted per (author, post, text)
with a partial aggregate, those groups are folded per author (total and best
group in the same aggregate), and the top authors are picked with a
``TakeOrderedAndProject``.  No author list ever travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.filters import filter_retweets
from postwave.operators.ranking import top_k


def retweets_per_user(posts: DataFrame) -> DataFrame:
    """``(retweeted_user_id, retweets)``: retweet rows per original author."""
    return (
        filter_retweets(posts).groupBy("retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )


def retweets_per_post(posts: DataFrame) -> DataFrame:
    """``(retweeted_user_id, retweeted_tweet_id, text, retweets)``.

    ``text`` is the retweet's own text, compared exactly, so one original
    retweeted with a full and a truncated text forms two groups.
    """
    return (
        filter_retweets(posts).groupBy("retweeted_user_id", "retweeted_tweet_id", "text")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )


def top_post_per_user(per_post: DataFrame) -> DataFrame:
    """One row per author: the group with the most retweets and the author's total.

    Ties go to the smaller ``retweeted_tweet_id``, then the smaller text by
    code point.  Picking the best group is a ``min`` over a struct, which
    aggregates partially on each task, so a hot author is never gathered in
    one place.
    """
    best = F.min(F.struct(
        (-F.col("retweets")).alias("neg_retweets"),
        F.col("retweeted_tweet_id"),
        F.col("text"),
    ))
    return (
        per_post.groupBy("retweeted_user_id")
        .agg(F.sum("retweets").alias("retweets"), best.alias("best"))
        .select(
            "retweeted_user_id",
            F.col("best.retweeted_tweet_id").alias("retweeted_tweet_id"),
            F.col("best.text").alias("text"),
            (-F.col("best.neg_retweets")).alias("post_retweets"),
            F.col("retweets").cast("bigint").alias("retweets"),
        )
    )


def top_retweeted_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most retweets, ties by id ascending; rank 1..k."""
    ranked = top_k(retweets_per_user(posts), ["retweeted_user_id"], k, count="retweets")
    return ranked.select("rank", "retweeted_user_id", "retweets")


def most_retweeted(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each of the ``k`` most-retweeted authors, in rank order, their best post."""
    per_user = top_post_per_user(retweets_per_post(posts))
    ranked = top_k(per_user, ["retweeted_user_id"], k, count="retweets")
    return ranked.select("rank", "retweeted_user_id", "retweets", "retweeted_tweet_id", "text", "post_retweets")


def restrict_to_users(retweets: DataFrame, users: DataFrame, how: str = "left_semi") -> DataFrame:
    """Retweets whose author is in ``users`` (a table with ``retweeted_user_id``).

    Spark broadcasts ``users`` if it is small, as a top-k table is, and
    shuffles both sides otherwise.
    """
    return retweets.join(users, "retweeted_user_id", how)


def retweets_of_top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """All retweet rows whose author is among the ``k`` most retweeted, with the author's rank."""
    top = top_retweeted_authors(posts, k).select("retweeted_user_id", "rank")
    rows = restrict_to_users(filter_retweets(posts), top, how="inner")
    return rows.select(
        "rank", "tweet_id", "text", "user_id", "user_name", "followers_count", "language",
        "is_retweet", "retweeted_user_id", "retweeted_tweet_id", "timestamp_ms",
    )


def retweet_delay(posts: DataFrame) -> DataFrame:
    """Per original post present in the data, how fast its retweets followed.

    ``(retweeted_tweet_id, retweeted_user_id, original_ms, retweets,
    first_delay_ms, last_delay_ms)``.  A post and its retweets are folded by the
    post's id in one partial aggregate, so a viral post costs a row per task.
    A post seen twice keeps its earliest timestamp.
    """
    retweeted = F.col("is_retweet")
    of_retweets = lambda c: F.when(retweeted, F.col(c))
    folded = (
        posts.groupBy(F.when(retweeted, F.col("retweeted_tweet_id")).otherwise(F.col("tweet_id")).alias("retweeted_tweet_id"))
        .agg(
            F.min(of_retweets("retweeted_user_id")).alias("retweeted_user_id"),
            F.min(F.when(~retweeted, F.col("timestamp_ms"))).alias("original_ms"),
            F.count_if(retweeted).alias("retweets"),
            F.min(of_retweets("timestamp_ms")).alias("first_ms"),
            F.max(of_retweets("timestamp_ms")).alias("last_ms"),
        )
    )
    return folded.where("retweeted_tweet_id is not null and original_ms is not null and retweets > 0").select(
        "retweeted_tweet_id", "retweeted_user_id", "original_ms", "retweets",
        (F.col("first_ms") - F.col("original_ms")).alias("first_delay_ms"),
        (F.col("last_ms") - F.col("original_ms")).alias("last_delay_ms"),
    )


def post_reach(posts: DataFrame) -> DataFrame:
    """Per retweeted post: ``retweeters``, the accounts that passed it on, and ``reach``, their followers together.

    An account counts once, with the most followers it had in any of its
    retweets of the post.  Both steps add up on each task before the shuffle,
    the first by account, so neither a viral post nor a busy relay gathers in
    one place.
    """
    post = ["retweeted_user_id", "retweeted_tweet_id"]
    accounts = filter_retweets(posts).groupBy(*post, "user_id").agg(F.max("followers_count").alias("followers"))
    return accounts.groupBy(*post).agg(
        F.count(F.lit(1)).alias("retweeters"),
        F.sum(F.col("followers").cast("decimal(20,0)")).cast("decimal(38,0)").alias("reach"),
    )


def retweet_share(posts: DataFrame) -> DataFrame:
    """Per language code: ``posts``, ``retweets``, ``originals`` and ``retweet_share``
    (retweets over posts), from one partial aggregate."""
    return (
        posts.groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("is_retweet")).alias("retweets"),
        )
        .select(
            "language", "posts", "retweets",
            (F.col("posts") - F.col("retweets")).alias("originals"),
            (F.col("retweets") / F.col("posts")).alias("retweet_share"),
        )
    )
