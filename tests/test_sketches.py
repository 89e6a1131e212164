"""Bounded-memory top-k estimates against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pandas as pd

from postwave.operators import sketches
from postwave.schemas import STREAM_POST
from postwave.streaming.runner import run_checkpointed


def skewed_keys(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    hot = ["hot"] * (n // 3)
    tail = [f"k{int(rng.paretovariate(1.1))}" for _ in range(n - len(hot))]
    keys = hot + tail
    rng.shuffle(keys)
    return keys


def check_bounds(ranked: list[tuple[str, int]], truth: Counter, k: int, eps: float) -> None:
    n = sum(truth.values())
    c = sorted(truth.values(), reverse=True)[k - 1] if len(truth) >= k else 0
    got = dict(ranked)
    assert len(got) == min(k, len(truth))
    for key, est in got.items():
        assert truth[key] <= est <= truth[key] + eps * n
        assert truth[key] >= c - eps * n
    for key, count in truth.items():
        if count > c + eps * n:
            assert key in got


def test_merge_keeps_at_most_m_counters():
    summary = pd.Series(dtype="int64")
    for start in range(0, 1000, 100):
        chunk = pd.Series(1, index=pd.Index([f"k{i}" for i in range(start, start + 100)]), dtype="int64")
        summary = sketches.merge_counts(summary, chunk, 50)
        assert len(summary) <= 50


def test_partition_summaries_meet_the_error_bound(spark):
    eps, k = 0.01, 10
    keys = skewed_keys(20000)
    df = spark.createDataFrame([(x,) for x in keys], "key string").repartition(8)
    ranked = sketches.approx_top_k(df, ["key"], k, eps).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    check_bounds([(r.key, r.estimate) for r in ranked], Counter(keys), k, eps)


def test_two_key_columns(spark):
    eps, k = 0.02, 5
    rows = [(a, b) for a, b in zip(skewed_keys(6000, 1), skewed_keys(6000, 2))]
    df = spark.createDataFrame(rows, "w1 string, w2 string").repartition(4)
    ranked = sketches.approx_top_k(df, ["w1", "w2"], k, eps).collect()
    check_bounds([((r.w1, r.w2), r.estimate) for r in ranked], Counter(rows), k, eps)


def test_stream_state_is_bounded_and_meets_the_bound(spark, scratch_dir):
    eps, k, buckets = 0.01, 10, 4
    keys = skewed_keys(8000, 3)
    t = dt.datetime(2025, 3, 14, 19, 0, 0)
    landing = f"{scratch_dir}/landing"
    for part in range(2):
        chunk = keys[part * 4000:(part + 1) * 4000]
        spark.createDataFrame(
            [(part * 4000 + i, "u", "en", [x], t, t) for i, x in enumerate(chunk)], STREAM_POST
        ).coalesce(1).write.mode("append").parquet(landing)
    current = f"{scratch_dir}/current"

    def keep(batch, batch_id):
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(current)

    def run_once():
        stream = spark.readStream.schema(STREAM_POST).option("maxFilesPerTrigger", "1").parquet(landing)
        rows = stream.selectExpr("tweet_id", "hashtags[0] AS tag")
        summaries = sketches.streaming_summaries(rows, ["tag"], eps, salt="tweet_id", buckets=buckets)
        run_checkpointed(summaries.writeStream.outputMode("update").foreachBatch(keep), f"{scratch_dir}/ckpt")

    run_once()
    more = [f"k{i}" for i in range(300)] + ["hot"] * 500  # a third landing after a restart
    keys += more
    spark.createDataFrame(
        [(100000 + i, "u", "en", [x], t, t) for i, x in enumerate(more)], STREAM_POST
    ).coalesce(1).write.mode("append").parquet(landing)
    run_once()
    stored = spark.read.parquet(current)
    assert stored.count() <= buckets * sketches.counters_for(eps) + buckets
    ranked = sketches.estimate_top_k(sketches.bucket_summaries_to_rows(stored, ["tag"]), ["tag"], k, eps).collect()
    check_bounds([(r.tag, r.estimate) for r in ranked], Counter(keys), k, eps)


def test_approximate_jobs_meet_their_bounds_on_the_tables(spark, table_dir):
    from postwave.operators.bigrams import bigram_counts
    from postwave.operators.filters import drop_unnamed_users, filter_language, filter_language_ci
    from postwave.operators.hashtags import explode_hashtags
    from postwave.plans import sketches as approx
    from postwave.plans import tables

    eps = 0.001
    pairs = Counter({(r.w1, r.w2): r["count"] for r in bigram_counts(tables.extended_posts(spark, table_dir), "en").collect()})
    ranked = approx.approx_top_bigrams(spark, table_dir, "en", 10, eps).collect()
    check_bounds([((r.w1, r.w2), r.estimate) for r in ranked], pairs, 10, eps)

    stream = tables.stream_posts(spark, table_dir)
    tags = Counter(r.hashtag for r in filter_language(explode_hashtags(stream), "en").collect())
    ranked = approx.approx_top_hashtags(spark, table_dir, "en", 10, eps).collect()
    check_bounds([(r.hashtag, r.estimate) for r in ranked], tags, 10, eps)

    users = Counter((r.user_name, r.language) for r in drop_unnamed_users(filter_language_ci(stream, "en")).collect())
    ranked = approx.approx_running_top_users(spark, table_dir, "en", 20, eps).collect()
    check_bounds([((r.user_name, r.language), r.estimate) for r in ranked], users, 20, eps)


def test_flat_data_still_lists_k_keys(spark):
    eps, k = 0.05, 10
    keys = [f"k{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in keys], "key string").repartition(4)
    ranked = sketches.approx_top_k(df, ["key"], k, eps).collect()
    assert len(ranked) == k
    check_bounds([(r.key, r.estimate) for r in ranked], Counter(keys), k, eps)
