"""Influence of accounts in the retweet network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.filters import filter_retweets
from postwave.session import new_run_dir


def retweet_links(posts: DataFrame) -> DataFrame:
    """``user_id``, ``retweeted_user_id`` and ``retweets``, how often the one retweets the other."""
    return filter_retweets(posts).groupBy("user_id", "retweeted_user_id").agg(F.count(F.lit(1)).alias("retweets"))


def retweet_influence(posts: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``user_id``, ``influence`` and ``retweets`` received, for every account that retweets or is retweeted.

    In each round an account passes ``damping`` of its influence on to those it
    retweets, in proportion to how often.  What is left over, and all influence
    of accounts that retweet nobody, is spread evenly; the sum stays 1.

    Posts are read once.  A round reads the table of links and the last
    round's influence, adds up by account before it shuffles, and writes a row
    per account, so a lost executor repeats part of one round.
    """
    spark = posts.sparkSession
    run = new_run_dir(spark, "retweet_influence")
    retweet_links(posts).write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    given = links.groupBy("user_id").agg(F.sum("retweets").alias("given"))
    links.join(given, "user_id").select(
        F.col("user_id").alias("giver"), F.col("retweeted_user_id").alias("taker"), (F.col("retweets") / F.col("given")).alias("part"),
    ).write.parquet(f"{run}/parts")
    parts = spark.read.parquet(f"{run}/parts")
    accounts = links.select("user_id", F.lit(0).alias("retweets"), F.lit(True).alias("gives")).unionByName(
        links.select(F.col("retweeted_user_id").alias("user_id"), "retweets", F.lit(False).alias("gives")))
    accounts.groupBy("user_id").agg(F.sum("retweets").alias("retweets"), F.max("gives").alias("gives")).write.parquet(f"{run}/accounts")
    accounts = spark.read.parquet(f"{run}/accounts")
    idle = F.sum(F.when(F.col("gives"), 0.0).otherwise(F.col("influence")))

    count = accounts.count()
    current = accounts.withColumn("influence", F.lit(1.0) / F.lit(max(count, 1)))
    kept = current.agg(idle).first()[0] or 0.0
    for number in range(rounds if count else 0):
        passed = parts.join(current, parts["giver"] == current["user_id"]).select(
            F.col("taker").alias("user_id"), F.lit(0).cast("bigint").alias("retweets"), F.lit(False).alias("gives"),
            (F.col("influence") * F.col("part")).alias("taken"))
        everyone = current.select("user_id", "retweets", "gives", F.lit(0.0).alias("taken"))
        even = (1 - damping) / count + damping * kept / count
        total = everyone.unionByName(passed).groupBy("user_id").agg(
            F.sum("retweets").alias("retweets"), F.max("gives").alias("gives"),
            (F.sum("taken") * F.lit(float(damping)) + F.lit(even)).alias("influence"))
        total.write.parquet(f"{run}/round={number}")
        current = spark.read.schema(total.schema).parquet(f"{run}/round={number}")
        kept = current.agg(idle).first()[0]
    return current.select("user_id", "influence", "retweets")
