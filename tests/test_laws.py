"""Totals that must agree across jobs, checked on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from postwave.plans import tables
from postwave.plans.catalog import job


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_pair_rows_equal_tokens_minus_one(spark, table_dir):
    tokens = job("tokenize_posts")(spark, table_dir)
    expected = total(tokens.select(F.greatest(F.size("tokens") - 1, F.lit(0)).alias("n")), "n")
    assert job("post_bigrams")(spark, table_dir).count() == expected


def test_bigram_counts_sum_to_the_language_pairs(spark, table_dir):
    pairs = job("post_bigrams")(spark, table_dir).where(F.col("language") == "en").count()
    assert total(job("bigram_counts")(spark, table_dir), "count") == pairs


def test_window_totals(spark, table_dir):
    rows = tables.stream_posts(spark, table_dir).count()
    assert total(job("tumbling_count")(spark, table_dir), "posts") == rows
    assert total(job("sliding_count")(spark, table_dir), "posts") == 3 * rows
    assert total(job("arrival_time_volume")(spark, table_dir), "posts") == rows
    volume = job("stream_volume")(spark, table_dir)
    assert total(volume.where(F.col("window_seconds") == 5), "posts") == rows
    assert total(volume.where(F.col("window_seconds") == 15), "posts") == 3 * rows


def test_language_window_totals(spark, table_dir):
    named = total(job("language_name_counts")(spark, table_dir), "posts")
    assert total(job("tumbling_language_counts")(spark, table_dir), "count") == named
    assert total(job("sliding_language_counts")(spark, table_dir), "count") == 3 * named
    assert total(job("arrival_time_language_counts")(spark, table_dir), "count") == named
    unmapped = total(job("unmapped_language_codes")(spark, table_dir), "posts")
    stream = tables.stream_posts(spark, table_dir)
    codes = tables.language_map(spark, table_dir).select(F.col("code").alias("language")).distinct()
    matched = stream.join(codes, "language", "left_semi").count()
    assert matched + unmapped == stream.count()


def test_hashtag_counts_match_their_lists(spark, table_dir):
    counts = job("hashtag_counts")(spark, table_dir)
    assert counts.where(F.col("count") != F.size("tweet_ids")).count() == 0
    assert total(counts, "count") == job("explode_hashtags")(spark, table_dir).count()
    assert total(job("window_hashtag_counts")(spark, table_dir), "count") == total(counts, "count")


def test_retweet_totals(spark, table_dir):
    per_user = {r.retweeted_user_id: r.retweets for r in job("retweets_per_user")(spark, table_dir).collect()}
    per_post = job("retweets_per_post")(spark, table_dir).groupBy("retweeted_user_id").agg(F.sum("retweets").alias("n"))
    assert {r.retweeted_user_id: r.n for r in per_post.collect()} == per_user
    top = job("top_retweeted_authors")(spark, table_dir)
    assert job("retweets_of_top_authors")(spark, table_dir).count() == total(top, "retweets")


def test_running_counts_cover_named_rows(spark, table_dir):
    named = tables.stream_posts(spark, table_dir).where(F.col("user_name").isNotNull()).count()
    assert total(job("running_user_counts")(spark, table_dir), "count") == named
