"""Validation rules of the post parsers, one changed field at a time."""

from __future__ import annotations

import json

import pytest

from postwave.operators.parse import parse_extended_posts, parse_posts, validate_lines
from tests.conftest import plan_text

# Made-up post for the tests; every case below changes one thing in it.
BASE = {
    "id": 1900622966811525120,
    "text": "hola a todos",
    "lang": "es",
    "timestamp_ms": "1741978801000",
    "user": {"id": 1000000000048, "name": "Ana", "followers_count": 12},
}


def line(**changes) -> str:
    post = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        target = post
        keys = path.split("__")
        for key in keys[:-1]:
            target = target[key]
        if value is ...:
            target.pop(keys[-1], None)
        else:
            target[keys[-1]] = value
    return json.dumps(post)


def run(spark, lines, extended=False):
    df = spark.createDataFrame([(i + 1, text) for i, text in enumerate(lines)], "line_no long, line string")
    parsed = parse_extended_posts(df) if extended else parse_posts(df)
    return parsed.collect()


CASES = [
    # (label, line, kept by six-column parser, kept by ten-column parser)
    ("valid", line(), True, True),
    ("blank", "", False, False),
    ("spaces", "   ", False, False),
    ("malformed", '{"id": ', False, False),
    ("top-level array", "[" + line() + "]", False, False),
    ("notice", '{"delete": {"status": {"id": 1}}}', False, False),
    ("timestamp missing", line(timestamp_ms=...), False, False),
    ("timestamp x", line(timestamp_ms="x"), False, False),
    ("timestamp quoted digits", line(timestamp_ms="10"), True, True),
    ("timestamp number", line(timestamp_ms=1741978801000), True, True),
    ("id with fraction", line(id=1.9), True, True),
    ("id quoted fraction", line(id="1.9"), False, False),
    ("id boolean", line(id=True), False, False),
    ("id padded string", line(id=" 1 "), False, False),
    ("text empty", line(text=""), True, True),
    ("text number", line(text=5), True, True),
    ("text looks like JSON", line(text='{"a": 1}'), True, True),
    ("text null", line(text=None), False, False),
    ("text object", line(text={"a": 1}), False, False),
    ("lang null", line(lang=None), False, False),
    ("lang missing", line(lang=...), False, False),
    ("no follower count", line(user__followers_count=...), True, False),
    ("retweeted_status null", line(retweeted_status=None), True, False),
    ("retweeted_status empty", line(retweeted_status={}), True, False),
    ("retweeted_status without user", line(retweeted_status={"id": 5}), True, False),
    ("retweet", line(retweeted_status={"id": 5, "user": {"id": 7}}), True, True),
]


@pytest.mark.parametrize("label,text,six,ten", CASES, ids=[c[0] for c in CASES])
def test_validation_rule(spark, label, text, six, ten):
    assert (len(run(spark, [text])) == 1) is six
    assert (len(run(spark, [text], extended=True)) == 1) is ten


def test_values_are_exact(spark):
    (row,) = run(spark, [line(id=9007199254740993, timestamp_ms=10)])
    assert row.tweet_id == 9007199254740993
    assert row.timestamp_ms == 10
    assert (row.text, row.user_id, row.user_name, row.language) == ("hola a todos", 1000000000048, "Ana", "es")


def test_fraction_truncates_toward_zero(spark):
    (row,) = run(spark, [line(id=-1.9)])
    assert row.tweet_id == -1


def test_text_keeps_newlines_and_spaces(spark):
    (row,) = run(spark, [line(text=" two\nlines ")])
    assert row.text == " two\nlines "


def test_retweet_fields(spark):
    original, retweet = run(spark, [line(), line(retweeted_status={"id": 5, "user": {"id": 7}})], extended=True)
    assert (original.is_retweet, original.retweeted_user_id, original.retweeted_tweet_id) == (False, -1, -1)
    assert (retweet.is_retweet, retweet.retweeted_user_id, retweet.retweeted_tweet_id) == (True, 7, 5)


def test_repeated_lines_give_repeated_rows(spark):
    assert len(run(spark, [line(), line()])) == 2


def test_every_rejected_line_has_a_reason(spark):
    texts = [c[1] for c in CASES]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no long, line string")
    checked = validate_lines(df, extended=True, keep=["line_no"]).collect()
    for row in checked:
        expected_valid = CASES[row.line_no][3]
        assert (row.reason is None) is expected_valid, CASES[row.line_no][0]


def test_one_json_parse_per_line(spark):
    df = spark.createDataFrame([(1, line())], "line_no long, line string")
    plan = plan_text(parse_extended_posts(df).where("language = 'es'"))
    assert plan.count("parseJson") == 1


def test_only_whole_lines_are_posts(spark):
    # Posts made up for the test.
    post = ('{"id": 1, "text": "t", "user": {"id": 2, "name": "n"}, "lang": "en", "timestamp_ms": "3", "x": {"a": 1, "a": 2}}')
    lines = [post, " " + post + " ", post + " xyz", post + post, post + "," + post, post + "}", post + "]",
             post.replace('"3"', '"3\\n"'), "[" + post + "]", "null"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    assert sorted(r.n for r in parse_posts(df, keep=["n"]).collect()) == [0, 1]
    reasons = {r.n: r.reason for r in validate_lines(df, extended=False, keep=["n"]).collect()}
    assert [n for n, reason in reasons.items() if reason is None] == [0, 1]
