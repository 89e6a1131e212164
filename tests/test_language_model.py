"""Languages recovered from text: accuracy on held-out posts, and that their labels are never read."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from postwave.operators.language_model import recover_languages
from postwave.plans import posts as post_jobs
from postwave.plans import tables
from postwave.schemas import EXTENDED_POST


def made(spark, rows):
    """Original posts made up for the tests."""
    return spark.createDataFrame([(i, text, 1, "n", 1, lang, False, -1, -1, 0) for i, text, lang in rows], EXTENDED_POST)


def test_nine_in_ten_held_out_posts_get_their_language(spark, table_dir):
    posts = tables.extended_posts(spark, table_dir).where("not is_retweet")
    got = post_jobs.recover_languages(spark, table_dir).collect()
    asked = posts.where("lower(language) = 'und' or tweet_id % 5 = 0").select("tweet_id", "language").collect()
    assert Counter((r.tweet_id, r.language) for r in got) == Counter((r.tweet_id, r.language) for r in asked)
    assert all(r.held_out == (r.language.lower() != "und") for r in got)
    held_out = [r for r in got if r.held_out]
    assert len(held_out) > 400 and sum(r.predicted == r.language.lower() for r in held_out) >= 0.9 * len(held_out)
    known = {r.l for r in posts.where("tweet_id % 5 <> 0").select(F.lower("language").alias("l")).distinct().collect()}
    assert {r.predicted for r in got} <= known - {"und"}


def test_held_out_labels_and_texts_are_not_learned(spark):
    training = [(5 * i + 1, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("el perro y el gato", "ES")] * 20)]
    asked = [(5, "the dog", "xx"), (10, "el gato", "en"), (11, "", "und"), (12, "the cat", "UND"), (13, "@the #the 123", "und"), (12, "the cat", "UND")]
    got = Counter((r.tweet_id, r.language, r.held_out, r.predicted) for r in recover_languages(made(spark, training + asked)).collect())
    named = {(i, lang): predicted for i, lang, _, predicted in got}
    assert named[5, "xx"] == named[12, "UND"] == "en" and named[10, "en"] == "es"
    assert named[11, "und"] in ("en", "es") and named[13, "und"] in ("en", "es")
    assert got[12, "UND", False, "en"] == 2 and sum(got.values()) == len(asked)


def test_one_language_and_no_training_posts(spark):
    assert [r.predicted for r in recover_languages(made(spark, [(1, "a b", "en"), (5, "c", "fr")])).collect()] == ["en"]
    assert recover_languages(made(spark, [(5, "c", "fr"), (6, "d", "und")])).collect() == []
