"""Language codes, the language-name lookup and per-language counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 100_000


def _maybe_broadcast(table: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``table`` only when its row count is within ``limit``."""
    if table.isStreaming:
        return table
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def join_language_names(posts: DataFrame, lang_map: DataFrame,
                        broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join of posts to the lookup on ``language == code``.

    Null, unknown and wrong-case codes drop out; a code listed twice doubles
    its rows; codes sharing a name keep their own rows under that name.  The
    lookup is broadcast after its size is checked, so the post side never
    shuffles for the join.
    """
    names = _maybe_broadcast(lang_map.select("code", "language_name"), broadcast_limit)
    return posts.join(names, posts["language"] == names["code"], "inner").drop("code")


def language_counts(joined: DataFrame, count: str = "count") -> DataFrame:
    """Posts per language name, so codes that share a name merge."""
    return joined.groupBy("language_name").agg(F.count(F.lit(1)).alias(count))


def language_name_counts(posts: DataFrame, lang_map: DataFrame) -> DataFrame:
    """``(language_name, posts)`` over all posts through the lookup."""
    return language_counts(join_language_names(posts, lang_map), count="posts")


def language_code_counts(posts: DataFrame) -> DataFrame:
    """``(language, posts)``: rows per language code exactly as spelled."""
    return posts.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))


def unmapped_language_codes(posts: DataFrame, lang_map: DataFrame,
                            broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Language values (null included) that match no lookup code, with their rows.

    Codes are counted first, so the anti-join only sees one row per code.
    """
    codes = _maybe_broadcast(lang_map.select("code").distinct(), broadcast_limit)
    counts = language_code_counts(posts)
    return counts.join(codes, counts["language"] == codes["code"], "left_anti")
