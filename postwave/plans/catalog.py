"""Every ready-made job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postwave.plans import exports, posts, sketches, stream_tables, streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [exports, posts, stream_tables, streams, sketches]

JOB_NAMES = [
    "parse_posts", "parse_extended_posts", "quarantine_invalid_lines", "language_code_counts",
    "language_filter", "language_export", "export_all_languages", "ingest_stats_by_language",
    "publish_result", "tokenize_posts", "post_bigrams", "bigram_counts", "top_bigrams",
    "top_bigrams_per_language", "approx_top_bigrams", "retweets_per_user", "retweets_per_post",
    "top_post_per_user", "top_retweeted_authors", "retweets_of_top_authors", "most_retweeted",
    "read_language_map", "language_name_counts", "unmapped_language_codes", "late_posts",
    "stream_volume_zero_filled", "sliding_language_counts_with_expiry", "explode_hashtags",
    "hashtag_counts", "hashtag_table_audit", "top_hashtags", "top_hashtags_per_language",
    "upsert_hashtags", "stream_hashtags", "top_hashtags_after_stream", "hashtag_posts",
    "window_hashtag_counts", "approx_top_hashtags", "tumbling_count", "sliding_count",
    "stream_volume", "arrival_time_volume", "tumbling_language_counts", "sliding_language_counts",
    "arrival_time_language_counts", "stream_top_languages", "stream_top_languages_by_arrival",
    "stream_window_top_languages", "stream_console_report", "running_user_counts",
    "stream_top_users", "top_users_per_language", "approx_running_top_users", "land_post_stream",
    "stream_language_export", "retweet_delay", "duplicate_deliveries", "retweet_share", "trending_hashtags",
    "post_archive", "live_rankings", "post_reach", "retweet_influence", "recover_languages", "replay_archive", "hashtag_language_mix", "hashtag_pairs",
    "coordinated_retweets", "moment_keywords",
]


def job(name: str) -> Job:
    """The job called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(f"no job named {name!r}")


def jobs() -> dict[str, Job]:
    """All jobs by name."""
    return {name: job(name) for name in JOB_NAMES}
