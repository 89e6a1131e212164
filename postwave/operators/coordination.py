"""Accounts that retweet the same posts at nearly the same time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.filters import filter_retweets
from postwave.session import new_run_dir

# Accounts are divided into so many groups at least, and into more if one would have more retweets than that.
GROUPS = 8
GROUP_RETWEETS = 1_500_000
# Meetings, or posts of pairs, that a task holds at once.
HELD = 2_000_000


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to ``HELD`` at most; a larger one is taken alone."""
    upto, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = upto[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(upto, before + HELD, "right")))
        yield slice(start, end)
        start = end


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start on, ``sizes`` of them, and the place of the start that each belongs to."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


class Retweets:
    """The retweets of a group of accounts; accounts and posts are numbered from 0."""

    def __init__(self, user: np.ndarray, post: np.ndarray, at: np.ndarray, posts: int):
        self.users, account = np.unique(user, return_inverse=True)
        self.width = posts
        # What each account retweeted, by account and post.
        self.retweeted, self.place = np.unique(account * posts + post, return_inverse=True)
        self.posts = np.bincount(self.retweeted // posts, minlength=len(self.users))
        self.first = np.cumsum(self.posts) - self.posts
        self.post, self.at = post, at

    def near(self, other: Retweets, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Accounts of both groups that meet, and on how many posts; all of an account's meetings come together."""
        times, when = np.unique(other.at, return_inverse=True)
        moments = other.post * (len(times) + 1) + when
        order = np.argsort(moments)
        moments, account = moments[order], (other.retweeted // other.width)[other.place[order]]

        mine = np.argsort(self.place)
        place, at, post = self.place[mine], self.at[mine], self.post[mine] * (len(times) + 1)
        bounds = np.iinfo("int64")
        begin = np.searchsorted(moments, post + np.searchsorted(times, np.maximum(at, bounds.min + limit) - limit, "left"))
        end = np.searchsorted(moments, post + np.searchsorted(times, np.minimum(at, bounds.max - limit) + limit, "right"))
        rows = np.append(np.searchsorted(self.retweeted[place] // self.width, np.arange(len(self.users))), len(place))
        met = np.diff(np.append(0, np.cumsum(end - begin))[rows])
        for block in _blocks(met):
            own = slice(rows[block.start], rows[block.stop])
            found, owner = _spread(begin[own], (end - begin)[own])
            # An account may meet another more than once on a post.
            once = np.unique(place[own][owner] * len(other.users) + account[found])
            one = self.retweeted[once // len(other.users)] // self.width
            pairs, together = np.unique(one * len(other.users) + once % len(other.users), return_counts=True)
            yield pairs // len(other.users), pairs % len(other.users), together

    def shared(self, other: Retweets, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many posts the accounts ``one`` and those of the other group in ``two`` both retweeted."""
        counts = np.zeros(len(one), "int64")
        fewer = self.posts[one] <= other.posts[two]
        for a, b, x, y, pairs in ((self, other, one, two, np.flatnonzero(fewer)), (other, self, two, one, np.flatnonzero(~fewer))):
            for block in _blocks(a.posts[x[pairs]]):
                chosen = pairs[block]
                found, owner = _spread(a.first[x[chosen]], a.posts[x[chosen]])
                wanted = y[chosen][owner] * self.width + a.retweeted[found] % self.width
                at = np.minimum(np.searchsorted(b.retweeted, wanted), len(b.retweeted) - 1)
                counts[chosen] = np.bincount(owner[b.retweeted[at] == wanted], minlength=len(chosen))
        return counts


def coordinated_retweets(posts: DataFrame, seconds: int = 10, min_posts: int = 2, groups: int = GROUPS) -> DataFrame:
    """Pairs of accounts that retweet at least ``min_posts`` posts within ``seconds`` of each other.

    Columns: ``account_a`` < ``account_b``; ``together``, the posts on which
    they coincide; ``shared``, those that both retweeted at any time;
    ``posts_a`` and ``posts_b``, all that each retweeted.  Repeated rows
    change nothing.

    Accounts with fewer posts than that can't be in a pair and leave first.
    The rest are divided into ``groups``, and every two groups are compared in
    a task of their own, which has all retweets of its accounts.  So meetings,
    whose number grows with the square of a post's audience, are counted where
    they are found and never shuffled; a retweet is, once for each group.
    """
    spark = posts.sparkSession
    run = new_run_dir(spark, "coordinated_retweets")
    limit = int(1000 * seconds)
    # Of an account's retweets of a post within twice the limit, whoever is near one is near the first or the last.
    at = F.col("timestamp_ms")
    (filter_retweets(posts).groupBy("user_id", F.col("retweeted_tweet_id").alias("post"), F.expr(f"timestamp_ms div {2 * limit + 1}L"), at < 0)
     .agg(F.array_distinct(F.array(F.min(at), F.max(at))).alias("at")).select("user_id", "post", F.explode("at").alias("at"))
     .write.parquet(f"{run}/retweets"))
    retweets = spark.read.parquet(f"{run}/retweets")
    (retweets.groupBy("user_id", "post").agg(F.count("at").alias("retweets")).groupBy("user_id")
     .agg(F.count("post").alias("posts"), F.sum("retweets").alias("retweets"))
     .where(F.col("posts") >= min_posts).write.parquet(f"{run}/accounts"))
    accounts = spark.read.parquet(f"{run}/accounts")
    groups = max(groups, -(-(accounts.agg(F.sum("retweets")).first()[0] or 0) // GROUP_RETWEETS))

    low, high = F.least("group", "other"), F.greatest("group", "other")
    compared = (
        retweets.join(accounts.select("user_id"), "user_id", "left_semi")
        .withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .select(((high * (high + 1)) / 2 + low).cast("int").alias("task"), (low == high).alias("alone"),
                (F.col("group") > F.col("other")).alias("second"), "user_id", "post", "at")
        .repartitionById(groups * (groups + 1) // 2, "task"))

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([batch[name].to_numpy(zero_copy_only=False) for name in ("second", "user_id", "post", "at")]
                                                    for batch in batches), strict=True)]
        second, user, post, at = columns
        known, post = np.unique(post, return_inverse=True)
        alone = key[1].as_py()
        one = Retweets(user[~second], post[~second], at[~second], len(known))
        two = one if alone else Retweets(user[second], post[second], at[second], len(known))
        for a, b, together in one.near(two, limit):
            kept = (together >= min_posts) & ((a < b) | (not alone))
            a, b, together = a[kept], b[kept], together[kept]
            users, numbers = np.stack([one.users[a], two.users[b]]), np.stack([one.posts[a], two.posts[b]])
            turned = users[0] > users[1]
            users[:, turned], numbers[:, turned] = users[::-1, turned], numbers[::-1, turned]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*users, together, one.shared(two, a, b), *numbers)], names)

    names = ["account_a", "account_b", "together", "shared", "posts_a", "posts_b"]
    return compared.groupBy("task", "alone").applyInArrow(compare, ", ".join(f"{name} long" for name in names))
