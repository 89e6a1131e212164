"""Validating raw JSON lines into post tables.

Each line is parsed exactly once.  The parse sits behind a generator
(``explode(array(...))``) so that Catalyst cannot copy the expensive
``try_parse_json`` into every filter that reads a field of it.  The checked
fields sit behind another one, so that filters reuse them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.json import json_long, json_node, json_string, only_value, parse_json, retweet_fields, variant_type
from postwave.schemas import EXTENDED_POST_COLUMNS, POST_COLUMNS

# Required fields of every post, as (column, JSON path, type).
POST_FIELDS = [
    ("tweet_id", "$.id", "long"),
    ("text", "$.text", "string"),
    ("user_id", "$.user.id", "long"),
    ("user_name", "$.user.name", "string"),
    ("language", "$.lang", "string"),
    ("timestamp_ms", "$.timestamp_ms", "long"),
]
EXTENDED_EXTRA_FIELDS = [
    ("followers_count", "$.user.followers_count", "long"),
]


# The years 1 to 9999 in milliseconds since the epoch.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _with_variant(lines: DataFrame, keep: list[str]) -> DataFrame:
    # A key that occurs twice doesn't make a post invalid; its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = lines.select(*keep, F.explode(F.array(parse_json(F.col("line")))).alias("_parsed"))
    return parsed.select(*keep, F.explode(F.array(only_value(F.col("_parsed")))).alias("_v"))


def _field(v: Column, path: str, kind: str) -> Column:
    return json_long(v, path) if kind == "long" else json_string(v, path)


def _extract(lines: DataFrame, extended: bool, keep: list[str]) -> DataFrame:
    parsed = _with_variant(lines, keep + ["line"])
    v = F.col("_v")
    cols = [_field(v, path, kind).alias(name) for name, path, kind in POST_FIELDS]
    if extended:
        cols += [_field(v, path, kind).alias(name) for name, path, kind in EXTENDED_EXTRA_FIELDS]
        is_rt, rt_user, rt_tweet = retweet_fields(v)
        cols += [is_rt.alias("is_retweet"), rt_user.alias("retweeted_user_id"),
                 rt_tweet.alias("retweeted_tweet_id")]
    return parsed.select(*keep, "line", "_v", F.explode(F.array(F.struct(*cols))).alias("_fields")).select(
        *keep, "line", "_v", "_fields.*")


def _required(extended: bool) -> list[str]:
    return EXTENDED_POST_COLUMNS if extended else POST_COLUMNS


def drop_invalid(parsed: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a missing, null or unconvertible required field."""
    return parsed.dropna(how="any", subset=required)


def parse_posts(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines of ``lines`` (a ``line`` column) as the six-column post table.

    ``keep`` names input columns to carry along (for example ``file_name``).
    Blank, malformed and non-object lines and rows with a missing or
    unconvertible required field give no row; repeated lines repeat.
    """
    keep = keep or []
    rows = _extract(lines, extended=False, keep=keep)
    return drop_invalid(rows, POST_COLUMNS).select(*keep, *POST_COLUMNS)


def parse_extended_posts(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines as the ten-column post table.

    Stricter than :func:`parse_posts`: ``user.followers_count`` is required,
    and a present ``retweeted_status`` (even ``null``) marks a retweet whose
    ``id`` and ``user.id`` are then required.
    """
    keep = keep or []
    rows = _extract(lines, extended=True, keep=keep)
    return drop_invalid(rows, EXTENDED_POST_COLUMNS).select(*keep, *EXTENDED_POST_COLUMNS)


def parse_stream_records(lines: DataFrame) -> DataFrame:
    """Valid lines as stream records with their hashtags, so that streaming jobs can replay them.

    ``ts`` and ``received_at`` are the post's own time; posts outside the years
    1 to 9999 are dropped.  ``hashtags`` holds the texts listed in the post's
    entities, in order; null without such a list.
    """
    rows = drop_invalid(_extract(lines, extended=False, keep=[]), POST_COLUMNS)
    text = lambda entry: F.when(variant_type(json_node(entry, "$.text")) == "STRING", F.try_variant_get(entry, "$.text", "string"))
    listed = F.try_variant_get(F.col("_v"), "$.entities.hashtags", "array<variant>")
    hashtags = F.filter(F.transform(listed, text), lambda tag: tag.isNotNull())
    ts = F.when(F.col("timestamp_ms").between(FIRST_MS, LAST_MS), F.timestamp_millis(F.col("timestamp_ms")))
    return rows.select("tweet_id", "user_name", "language", hashtags.alias("hashtags"), ts.alias("ts"), ts.alias("received_at")).where(
        F.col("ts").isNotNull())


def _rejection_reason(extended: bool) -> Column:
    """Why a line fails validation, or ``NULL`` for a valid line."""
    v = F.col("_v")
    reason = (
        F.when(F.btrim(F.col("line")) == "", F.lit("blank line"))
        .when(v.isNull(), F.lit("malformed JSON"))
        .when(~variant_type(v).startswith("OBJECT"), F.lit("not a JSON object"))
    )
    notice = F.try_variant_get(v, "$.id", "variant").isNull() & (
        F.try_variant_get(v, "$.delete", "variant").isNotNull()
        | F.try_variant_get(v, "$.limit", "variant").isNotNull()
    )
    reason = reason.when(notice, F.lit("stream notice"))
    fields = POST_FIELDS + (EXTENDED_EXTRA_FIELDS if extended else [])
    for name, path, _ in fields:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing or invalid {path[2:]}"))
    if extended:
        reason = (
            reason.when(F.col("retweeted_tweet_id").isNull(), F.lit("retweet without a valid retweeted_status.id"))
            .when(F.col("retweeted_user_id").isNull(), F.lit("retweet without a valid retweeted_status.user.id"))
        )
    return reason


def validate_lines(lines: DataFrame, extended: bool = True, keep: list[str] | None = None,
                   notices: bool = False) -> DataFrame:
    """Every line with its parsed post columns and a rejection ``reason``.

    ``reason`` is ``NULL`` exactly for valid lines, so one pass can feed both
    the post table and a quarantine of rejected lines.  With ``notices`` there
    is also ``deleted_tweet_id``, the post that a line asks to delete.
    """
    keep = keep or []
    rows = _extract(lines, extended=extended, keep=keep)
    is_object = variant_type(F.col("_v")).startswith("OBJECT")
    deleted = [F.when(is_object, json_long(F.col("_v"), "$.delete.status.id")).alias("deleted_tweet_id")] if notices else []
    return rows.select(*keep, "line", *_required(extended), _rejection_reason(extended).alias("reason"), *deleted)
