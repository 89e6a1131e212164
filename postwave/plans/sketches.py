"""Approximate top-k jobs with bounded memory and a stated error ``eps * N``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import first_words, tokenize
from postwave.operators import sketches
from postwave.operators.filters import drop_unnamed_users, filter_language, filter_language_ci, filter_originals
from postwave.operators.hashtags import explode_hashtags
from postwave.plans import tables
from postwave.plans.streams import post_stream
from postwave.schemas import STREAM_POST
from postwave.session import output_dir
from postwave.streaming.runner import run_checkpointed


def approx_top_bigrams(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10,
                       eps: float = 0.001) -> DataFrame:
    """The ``k`` most frequent word pairs of ``lang``'s original posts, each estimate
    within ``[true, true + eps * N]`` where ``N`` is the number of pair occurrences."""
    posts = filter_originals(filter_language(tables.extended_posts(spark, table_dir), lang))
    tokens = posts.select(tokenize(F.col("text")).alias("tokens"))
    pairs = (
        tokens.select("tokens", F.posexplode(first_words(F.col("tokens"))).alias("pos", "w1"))
        .select("w1", F.col("tokens")[F.col("pos") + 1].alias("w2"))
    )
    return sketches.approx_top_k(pairs, ["w1", "w2"], k, eps)


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    """Summary buckets: by default one per shuffle partition, so the state spreads over the cluster."""
    return buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _stream_top_k(spark: SparkSession, table_dir: str, job: str, rows_of, keys: list[str], k: int,
                  eps: float, buckets: int | None) -> DataFrame:
    """Keep salted per-bucket summaries of a stream in state; rank the merged estimates.

    The state holds at most ``buckets * max(k, ceil(1/eps))`` counters,
    whatever the number of distinct keys.
    """
    buckets = _buckets(spark, buckets)
    run = output_dir(spark, job)
    current, checkpoint = f"{run}/summaries", f"{run}/checkpoint"
    summaries = sketches.streaming_summaries(rows_of(post_stream(spark, table_dir)), keys, eps,
                                             salt="tweet_id", buckets=buckets, k=k)

    def keep_current(batch: DataFrame, batch_id: int) -> None:
        # each touched bucket replaces its own folder; a replayed batch writes the same summaries
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(current))

    run_checkpointed(summaries.writeStream.outputMode("update").foreachBatch(keep_current), checkpoint)
    schema = sketches.streaming_summaries(rows_of(spark.createDataFrame([], STREAM_POST)), keys, eps,
                                          salt="tweet_id", buckets=buckets, k=k).schema
    try:
        stored = spark.read.schema(schema).parquet(current)
    except Exception as err:  # no trigger wrote summaries: the stream was empty
        if "PATH_NOT_FOUND" not in str(err):
            raise
        stored = spark.createDataFrame([], schema)
    return sketches.estimate_top_k(sketches.bucket_summaries_to_rows(stored, keys), keys, k, eps)


def approx_top_hashtags(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10,
                        eps: float = 0.001, buckets: int | None = None) -> DataFrame:
    """The ``k`` most-used hashtags of ``lang`` (exact) over the stream, from bounded state."""
    def rows_of(stream: DataFrame) -> DataFrame:
        return filter_language(explode_hashtags(stream), lang).select("tweet_id", "hashtag")

    ranked = _stream_top_k(spark, table_dir, "approx_top_hashtags", rows_of, ["hashtag"], k, eps, buckets)
    return ranked.select("rank", "hashtag", "estimate")


def approx_running_top_users(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 20,
                             eps: float = 0.001, buckets: int | None = None) -> DataFrame:
    """The ``k`` most active named users of ``lang`` (ignoring case) since the stream
    began, from state whose size does not depend on the number of users."""
    def rows_of(stream: DataFrame) -> DataFrame:
        return drop_unnamed_users(filter_language_ci(stream, lang)).select("tweet_id", "user_name", "language")

    ranked = _stream_top_k(spark, table_dir, "approx_running_top_users", rows_of,
                           ["user_name", "language"], k, eps, buckets)
    return ranked.select("rank", "user_name", "language", "estimate")
