"""Tokens and word pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from postwave.operators.bigrams import bigram_counts, explode_bigrams
from postwave.functions.text import tokenize


def tokens(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(tokenize(F.col("text")).alias("t")).first().t


def pairs(spark, text):
    df = spark.createDataFrame([(1, "en", text)], "tweet_id long, language string, text string")
    df = df.select("tweet_id", "language", tokenize(F.col("text")).alias("tokens"))
    return [(r.position, r.w1, r.w2) for r in explode_bigrams(df).orderBy("position").collect()]


def test_trim_lower_split(spark):
    assert tokens(spark, "\n A  b\tC ") == ["a", "b", "c"]
    assert pairs(spark, "\n A  b\tC ") == [(1, "a", "b"), (2, "b", "c")]


def test_controls_are_trimmed_but_no_break_space_is_not_a_separator(spark):
    assert tokens(spark, "\x01hi\x1f") == ["hi"]
    assert tokens(spark, "two words") == ["two words"]
    assert pairs(spark, "two words") == []


def test_short_texts_give_no_pairs(spark):
    assert tokens(spark, "") == [""]
    assert tokens(spark, "   ") == [""]
    assert pairs(spark, "") == []
    assert pairs(spark, "one") == []


def test_punctuation_tags_and_emoji_stay(spark):
    assert tokens(spark, "Hola, #Eurovision 😍 https://x.example/a") == ["hola,", "#eurovision", "😍", "https://x.example/a"]


def test_repeats_within_a_post_all_count(spark):
    posts = spark.createDataFrame(
        [(1, "a b a b", "en", False)], "tweet_id long, text string, language string, is_retweet boolean"
    )
    counts = {(r.w1, r.w2): r["count"] for r in bigram_counts(posts, "en").collect()}
    assert counts == {("a", "b"): 2, ("b", "a"): 1}


def test_pairs_never_cross_posts_and_retweets_are_skipped(spark):
    posts = spark.createDataFrame(
        [(1, "x y", "en", False), (2, "z w", "en", False), (3, "y z", "en", True), (4, "x y", "EN", False)],
        "tweet_id long, text string, language string, is_retweet boolean",
    )
    counts = {(r.w1, r.w2): r["count"] for r in bigram_counts(posts, "en").collect()}
    assert counts == {("x", "y"): 1, ("z", "w"): 1}
