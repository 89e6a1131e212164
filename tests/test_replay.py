"""Landed posts replayed as stream records; all posts are made up for the tests."""

from __future__ import annotations

import json

from postwave.operators.parse import parse_stream_records
from postwave.plans import posts, streams
from postwave.session import OUTPUT_DIR_KEY


def line(tweet_id, timestamp_ms=0, **more):
    return json.dumps({"id": tweet_id, "text": "t", "lang": "en", "timestamp_ms": timestamp_ms, "user": {"id": 1, "name": "n"}} | more)


def test_hashtags_come_from_the_entities(spark):
    tags = lambda value: {"entities": {"hashtags": value}}
    cases = [
        (line(1), None), (line(2, entities=None), None), (line(3, **tags(None)), None), (line(4, **tags({"text": "a"})), None),
        (line(5, **tags([])), []), (line(6, **tags([{"text": "B"}, {"text": ""}, {"text": "B"}, {"text": "b"}])), ["B", "", "B", "b"]),
        (line(7, **tags([{"text": 5}, {"text": None}, {}, "a", None, [1], {"text": {"text": "c"}}])), []),
        (line(8, entities="none"), None),
    ]
    got = parse_stream_records(spark.createDataFrame([(text,) for text, _ in cases], "line string")).collect()
    assert {r.tweet_id: r.hashtags for r in got} == {i + 1: want for i, (_, want) in enumerate(cases)}


def test_posts_outside_the_calendar_are_dropped(spark):
    times = [-62_135_596_800_001, -62_135_596_800_000, 1_741_978_809_108, 253_402_300_799_999, 253_402_300_800_000, 2**63 - 1]
    lines = spark.createDataFrame([(line(i, time),) for i, time in enumerate(times)], "line string")
    got = parse_stream_records(lines)
    assert {r.tweet_id for r in got.select("tweet_id").collect()} == {1, 2, 3}
    assert got.where("tweet_id = 2 and ts = received_at").selectExpr("cast(ts as string) t").first().t == "2025-03-14 19:00:09.108"


def test_streaming_jobs_read_a_replayed_archive(spark, table_dir, scratch_dir):
    spark.conf.set(OUTPUT_DIR_KEY, scratch_dir)
    try:
        replayed = posts.replay_archive(spark, table_dir).count()
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    volumes = streams.tumbling_count(spark, f"{scratch_dir}/replay_archive")
    assert volumes.selectExpr("sum(posts)").first()[0] == replayed > 5000
