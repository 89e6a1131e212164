"""Word tokens, adjacent word pairs and their counts for original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import first_words, tokenize
from postwave.operators.filters import filter_language, filter_originals
from postwave.operators.ranking import top_k, top_k_per_group


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """``(tweet_id, language, tokens)`` for every original (non-retweet) post."""
    return filter_originals(posts).select("tweet_id", "language", tokenize(F.col("text")).alias("tokens"))


def explode_bigrams(tokenized: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per adjacent pair: ``position`` (1-based index of ``w1``), ``w1``, ``w2``.

    ``n`` tokens give ``n - 1`` pairs; fewer than two give none, and pairs
    never cross posts.
    """
    keep = keep if keep is not None else ["tweet_id", "language"]
    return (
        tokenized.select(*keep, "tokens", F.posexplode(first_words(F.col("tokens"))).alias("pos", "w1"))
        .select(
            *keep,
            (F.col("pos") + 1).cast("int").alias("position"),
            "w1",
            F.col("tokens")[F.col("pos") + 1].alias("w2"),
        )
    )


def post_bigrams(posts: DataFrame) -> DataFrame:
    """Every adjacent word pair of every original post, with its position."""
    return explode_bigrams(tokenize_posts(posts))


def bigram_counts(posts: DataFrame, lang: str) -> DataFrame:
    """Occurrences of each ordered pair ``(w1, w2)`` in original posts of ``lang``.

    Counted with a partial (map-side) aggregate before the shuffle, so a
    frequent pair costs one row per task, not one per occurrence.
    """
    originals = filter_language(posts, lang).select("tweet_id", "language", "text", "is_retweet")
    pairs = explode_bigrams(tokenize_posts(originals), keep=[])
    return pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("count"))


def top_bigrams(posts: DataFrame, lang: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of ``lang``'s original posts, ranked 1..k."""
    ranked = top_k(bigram_counts(posts, lang), ["w1", "w2"], k)
    return ranked.select("rank", "w1", "w2", "count")


def top_bigrams_per_language(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of original posts for every language code."""
    pairs = explode_bigrams(tokenize_posts(posts), keep=["language"])
    counts = pairs.groupBy("language", "w1", "w2").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["language"], ["w1", "w2"], k)
    return ranked.select("language", "rank", "w1", "w2", "count")
