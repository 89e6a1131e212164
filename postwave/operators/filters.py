"""Row filters on post tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_language(df: DataFrame, lang: str, column: str = "language") -> DataFrame:
    """Rows whose language equals ``lang`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(column) == F.lit(lang))


def filter_language_ci(df: DataFrame, lang: str, column: str = "language") -> DataFrame:
    """Rows whose language equals ``lang`` ignoring case; a null language never matches."""
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(lang)))


def filter_originals(posts: DataFrame) -> DataFrame:
    """Posts that are not retweets."""
    return posts.where(~F.col("is_retweet"))


def filter_retweets(posts: DataFrame) -> DataFrame:
    """Posts that are retweets."""
    return posts.where(F.col("is_retweet"))


def drop_unnamed_users(df: DataFrame) -> DataFrame:
    """Drop rows whose user name is null or the empty string; names of spaces stay."""
    return df.where(F.col("user_name").isNotNull() & (F.col("user_name") != ""))


def filter_taggable(posts: DataFrame) -> DataFrame:
    """Stream posts whose hashtag list and language are both non-null."""
    return posts.where(F.col("hashtags").isNotNull() & F.col("language").isNotNull())
