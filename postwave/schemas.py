"""Record schemas, fixed in code and applied on read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One landed line of a post file.
LINE = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

# The six-column post table.
POST = StructType([
    StructField("tweet_id", LongType(), False),
    StructField("text", StringType(), False),
    StructField("user_id", LongType(), False),
    StructField("user_name", StringType(), False),
    StructField("language", StringType(), False),
    StructField("timestamp_ms", LongType(), False),
])
POST_COLUMNS = [f.name for f in POST.fields]

# The ten-column post table with follower count and retweet fields.
EXTENDED_POST = StructType([
    StructField("tweet_id", LongType(), False),
    StructField("text", StringType(), False),
    StructField("user_id", LongType(), False),
    StructField("user_name", StringType(), False),
    StructField("followers_count", LongType(), False),
    StructField("language", StringType(), False),
    StructField("is_retweet", BooleanType(), False),
    StructField("retweeted_user_id", LongType(), False),
    StructField("retweeted_tweet_id", LongType(), False),
    StructField("timestamp_ms", LongType(), False),
])
EXTENDED_POST_COLUMNS = [f.name for f in EXTENDED_POST.fields]

# Field names of the exported JSON lines, in output order, paired with the
# post column each one carries.
EXPORT_FIELDS = [
    ("tweetId", "tweet_id"),
    ("text", "text"),
    ("userId", "user_id"),
    ("userName", "user_name"),
    ("language", "language"),
    ("timestampMs", "timestamp_ms"),
]
EXPORT = StructType([
    StructField("tweetId", LongType()),
    StructField("text", StringType()),
    StructField("userId", LongType()),
    StructField("userName", StringType()),
    StructField("language", StringType()),
    StructField("timestampMs", LongType()),
])

# An already-extracted stream record.
STREAM_POST = StructType([
    StructField("tweet_id", LongType(), False),
    StructField("user_name", StringType(), True),
    StructField("language", StringType(), True),
    StructField("hashtags", ArrayType(StringType(), True), True),
    StructField("ts", TimestampType(), False),
    StructField("received_at", TimestampType(), False),
])

# The stored hashtag table as it arrives from the key-value store export.
HASHTAG_ITEM = StructType([
    StructField("hashtag", StringType(), False),
    StructField("language", StringType(), False),
    StructField("counter", LongType(), False),
    StructField("tweet_ids", ArrayType(LongType(), True), False),
    StructField("updated_at", TimestampType(), False),
])

# The language lookup file, one row per line.
LANGUAGE_MAP_LINE = StructType([
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])
