"""Small building blocks: sorting, unions, formatting, serialization, id lists, restriction."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postwave.functions.format import format_result, posts_to_json
from postwave.functions.json import json_field, only_value, parse_json
from postwave.operators.hashtags import merge_tweet_ids
from postwave.operators.ranking import sort_by_count, top_k, union_all
from postwave.operators.retweets import restrict_to_users


def test_sort_and_top_k_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, count long")
    assert [r.w for r in sort_by_count(df, ["w"]).collect()] == ["c", "a", "b", "d"]
    assert [(r["rank"], r.w) for r in top_k(df, ["w"], 3).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_union_all_keeps_duplicates_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([("x", 1)], "v string, id long")
    assert sorted(tuple(r) for r in union_all(a, b, a).collect()) == [(1, "x")] * 3


def test_result_formats(spark):
    df = spark.createDataFrame([("a", "b", 9, "en", "English", "user", 3, 7, 11, "RT t", "tag")],
                               "w1 string, w2 string, count long, language string, language_name string, "
                               "user_name string, retweeted_user_id long, retweeted_tweet_id long, x long, "
                               "text string, hashtag string")
    row = df.select(*[format_result(s).alias(s) for s in
                      ["bigram", "retweeted_post", "name_count", "count_name", "hashtag"]]).first()
    assert tuple(row) == ("([a, b],9)", "(3,(7,RT t))", "(English,9)", "(9,user)", "(#tag , 9)")


def test_posts_to_json_field_order_and_exact_ids(spark):
    # a made-up post for the test
    df = spark.createDataFrame([(9007199254740993, "a\\nb", 1, "Ana", "es", 10)],
                               "tweet_id long, text string, user_id long, user_name string, language string, "
                               "timestamp_ms long")
    text = df.select(posts_to_json().alias("j")).first().j
    parsed = json.loads(text)
    assert list(parsed) == ["tweetId", "text", "userId", "userName", "language", "timestampMs"]
    assert parsed["tweetId"] == 9007199254740993 and parsed["text"] == "a\\nb"


def test_json_field_reads_nested_paths(spark):
    df = spark.createDataFrame([('{"user": {"id": "42", "name": 7}}',)], "line string")
    v = only_value(parse_json(F.col("line")))
    row = df.select(json_field(v, "$.user.id", "long").alias("i"), json_field(v, "$.user.name", "string").alias("n")).first()
    assert (row.i, row.n) == (42, "7")


def test_merged_id_lists_are_sorted_with_duplicates(spark):
    ids = spark.createDataFrame([("x", "en", 5), ("x", "en", 1), ("x", "en", 5), ("y", "en", 2)],
                                "hashtag string, language string, tweet_id long")
    got = {(r.hashtag, r.language): list(r.tweet_ids) for r in merge_tweet_ids(ids).collect()}
    assert got == {("x", "en"): [1, 5, 5], ("y", "en"): [2]}


def test_restrict_to_users_is_a_semi_join(spark):
    retweets = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "tweet_id long, retweeted_user_id long")
    users = spark.createDataFrame([(10,), (10,)], "retweeted_user_id long")
    assert sorted(r.tweet_id for r in restrict_to_users(retweets, users).collect()) == [1, 3]
