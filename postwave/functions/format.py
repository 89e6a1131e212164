"""Serializing posts and rendering ranked results as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwave.schemas import EXPORT_FIELDS


def posts_to_json(prefix: str = "") -> Column:
    """One JSON object per post with camelCase field names in export order.

    ``prefix`` qualifies the post column names (for example ``"p."``).
    """
    return F.to_json(F.struct(*[F.col(prefix + column).alias(name) for name, column in EXPORT_FIELDS]))


# Text renderings of ranked results, one line per row.
RESULT_STYLES = {
    # ([w1, w2],n)
    "bigram": ("([%s, %s],%d)", ["w1", "w2", "count"]),
    # (user,(id,text))
    "retweeted_post": ("(%d,(%d,%s))", ["retweeted_user_id", "retweeted_tweet_id", "text"]),
    # (name,n)
    "name_count": ("(%s,%d)", ["language_name", "count"]),
    # (n,name)
    "count_name": ("(%d,%s)", ["count", "user_name"]),
    # (#tag , n)
    "hashtag": ("(#%s , %d)", ["hashtag", "count"]),
}


def format_result(style: str) -> Column:
    """A text line for one ranked row in the given ``style``."""
    pattern, columns = RESULT_STYLES[style]
    return F.format_string(pattern, *[F.col(c) for c in columns])
