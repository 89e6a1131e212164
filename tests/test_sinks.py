"""Exports, rankings and publishing: written files read back as written."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.errors import AnalysisException

from postwave.sinks import files

SCHEMA = "tweet_id long, text string, user_id long, user_name string, language string, timestamp_ms long"
# Made-up posts for the tests.
POSTS = [(9007199254740993, 'two\nlines "quoted" <b>', 1, "Ana", "es", 10), (2, "", 3, "", "es", 11)]


def test_json_lines_round_trip_with_camel_case_fields_in_order(spark, scratch_dir):
    out = f"{scratch_dir}/export"
    files.write_posts(spark.createDataFrame(POSTS, SCHEMA), out)
    lines = [line for path in sorted(glob.glob(f"{out}/part-*")) for line in open(path, encoding="utf-8")]
    assert list(json.loads(lines[0]).keys()) == ["tweetId", "text", "userId", "userName", "language", "timestampMs"]
    back = sorted(tuple(r) for r in files.read_exported_posts(spark, out).collect())
    assert back == sorted(POSTS)


def test_export_fails_when_folder_exists(spark, scratch_dir):
    out = f"{scratch_dir}/export"
    files.write_posts(spark.createDataFrame(POSTS, SCHEMA), out)
    with pytest.raises(AnalysisException):
        files.write_posts(spark.createDataFrame(POSTS, SCHEMA), out)


def test_append_twice_duplicates_rows(spark, scratch_dir):
    out = f"{scratch_dir}/appended"
    df = spark.createDataFrame(POSTS, SCHEMA)
    files.append_posts(df, out)
    files.append_posts(df, out)
    assert files.read_exported_posts(spark, out).count() == 2 * len(POSTS)


def test_publish_replaces_the_target(spark, scratch_dir):
    target = f"{scratch_dir}/published"
    files.publish(spark.createDataFrame([("old",), ("older",)], "value string"), target)
    files.publish(spark.createDataFrame([("new",)], "value string"), target)
    assert [r.value for r in spark.read.text(target).collect()] == ["new"]


def test_ranking_is_one_file_in_rank_order(spark, scratch_dir):
    ranked = spark.createDataFrame([(2, "b", "c", 5), (1, "a", "b", 9)], "rank int, w1 string, w2 string, count long")
    out = f"{scratch_dir}/ranking"
    files.write_ranking(ranked.repartition(2), out, "bigram")
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    assert open(parts[0], encoding="utf-8").read().splitlines() == ["([a, b],9)", "([b, c],5)"]
