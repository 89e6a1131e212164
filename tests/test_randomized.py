"""Randomized inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F

from postwave.functions.text import tokenize
from postwave.operators.bigrams import explode_bigrams
from postwave.operators.parse import parse_extended_posts

MISSING = object()
LONG_MAX = 2**63 - 1

# Candidate JSON values for a field: integers (some above 2**53), numbers with a
# fraction, digit strings, other strings, booleans, null, objects, arrays, absent.
CANDIDATES = [
    7, -3, 0, 9007199254740993, 1900622966811525120, 2**63, 1.9, -2.5, 3.0,
    "12", "+4", "-8", " 5", "5 ", "1.9", "x", "", "true", True, False, None,
    {"a": 1}, [1, 2], MISSING,
]


def as_long(value):
    if value is MISSING or value is None or isinstance(value, (bool, dict, list)):
        return None
    if isinstance(value, int):
        return value if -2**63 <= value <= LONG_MAX else None
    if isinstance(value, float):
        return int(value)
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        number = int(value)
        return number if -2**63 <= number <= LONG_MAX else None
    return None


def as_string(value):
    if value is MISSING or value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return str(value)


def present(fields: dict) -> dict:
    return {k: v for k, v in fields.items() if v is not MISSING}


def build(rng):
    fields = {name: rng.choice(CANDIDATES) for name in
              ["id", "text", "lang", "timestamp_ms", "user_id", "name", "followers"]}
    fields.update({k: rng.choice([v for v in CANDIDATES if not isinstance(v, float)])
                   for k in ["text", "lang", "name"]})
    if rng.random() < 0.3:
        fields.update({"id": rng.randint(0, 10**18), "text": "t", "lang": "en", "timestamp_ms": "1",
                       "user_id": 1, "name": "n", "followers": 2})
    retweet = rng.choice([MISSING, None, {}, present({"id": rng.choice(CANDIDATES)}),
                          present({"id": rng.choice(CANDIDATES), "user": present({"id": rng.choice(CANDIDATES)})})])
    user = {k: v for k, v in (("id", fields["user_id"]), ("name", fields["name"]),
                              ("followers_count", fields["followers"])) if v is not MISSING}
    post = {k: v for k, v in (("id", fields["id"]), ("text", fields["text"]), ("lang", fields["lang"]),
                              ("timestamp_ms", fields["timestamp_ms"]), ("user", user),
                              ("retweeted_status", retweet)) if v is not MISSING}
    return post


def expected(post):
    user = post.get("user", {})
    row = [as_long(post.get("id", MISSING)), as_string(post.get("text", MISSING)),
           as_long(user.get("id", MISSING)), as_string(user.get("name", MISSING)),
           as_long(user.get("followers_count", MISSING)), as_string(post.get("lang", MISSING))]
    is_retweet = "retweeted_status" in post
    rt = post.get("retweeted_status")
    if is_retweet:
        rt = rt if isinstance(rt, dict) else {}
        rt_user = rt.get("user") if isinstance(rt.get("user"), dict) else {}
        rt_ids = [as_long(rt_user.get("id", MISSING)), as_long(rt.get("id", MISSING))]
    else:
        rt_ids = [-1, -1]
    row += [is_retweet, *rt_ids, as_long(post.get("timestamp_ms", MISSING))]
    return None if any(v is None for v in row) else tuple(row)


def test_parser_matches_the_rules_on_random_posts(spark):
    rng = random.Random(11)
    posts = [build(rng) for _ in range(400)]
    lines = [json.dumps(p) for p in posts]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: tuple(r)[1:] for r in parse_extended_posts(df, keep=["line_no"]).collect()}
    want = {i: expected(p) for i, p in enumerate(posts) if expected(p) is not None}
    assert got == want
    assert 20 < len(want) < 400


def python_tokens(text: str) -> list[str]:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return re.split(r"[ \t\n\r\f\v]+", text[start:end].lower())


def test_tokens_and_pairs_match_python_on_random_texts(spark):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "Ç", "#", ",", " ", "  ", "\t", "\n", "\r", "\x0b", "\x0c", "\x01", " ", "😍", "ß"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "tweet_id long, language string, text string")
    tokenized = df.select("tweet_id", "language", tokenize(F.col("text")).alias("tokens"))
    got_tokens = {r.tweet_id: list(r.tokens) for r in tokenized.collect()}
    assert got_tokens == {i: python_tokens(t) for i, t in enumerate(texts)}
    got_pairs = sorted((r.tweet_id, r.position, r.w1, r.w2) for r in explode_bigrams(tokenized).collect())
    want_pairs = sorted((i, p + 1, toks[p], toks[p + 1])
                        for i, toks in ((i, python_tokens(t)) for i, t in enumerate(texts))
                        for p in range(len(toks) - 1))
    assert got_pairs == want_pairs
