"""Reference SQL of every job with a fixed result, keyed by job name.

Each statement is DuckDB SQL over the input tables registered as views
under their table names.  Jobs whose result is not fixed (approximate
rankings, printed reports, free-text rejection reasons) have none.
"""

from __future__ import annotations

from postwave.plans import exports, posts, stream_tables, streams


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "parse_posts": exports.PARSE_POSTS_SQL,
        "parse_extended_posts": exports.PARSE_EXTENDED_POSTS_SQL,
        "language_code_counts": exports.LANGUAGE_CODE_COUNTS_SQL,
        "language_filter": exports.LANGUAGE_FILTER_SQL,
        "language_export": exports.LANGUAGE_EXPORT_SQL,
        "export_all_languages": exports.EXPORT_ALL_LANGUAGES_SQL,
        "ingest_stats_by_language": exports.INGEST_STATS_BY_LANGUAGE_SQL,
        "publish_result": exports.PUBLISH_RESULT_SQL,
        "tokenize_posts": posts.TOKENIZE_POSTS_SQL,
        "post_bigrams": posts.POST_BIGRAMS_SQL,
        "bigram_counts": posts.BIGRAM_COUNTS_SQL,
        "top_bigrams": posts.TOP_BIGRAMS_SQL,
        "top_bigrams_per_language": posts.TOP_BIGRAMS_PER_LANGUAGE_SQL,
        "retweets_per_user": posts.RETWEETS_PER_USER_SQL,
        "retweets_per_post": posts.RETWEETS_PER_POST_SQL,
        "top_post_per_user": posts.TOP_POST_PER_USER_SQL,
        "top_retweeted_authors": posts.TOP_RETWEETED_AUTHORS_SQL,
        "retweets_of_top_authors": posts.RETWEETS_OF_TOP_AUTHORS_SQL,
        "most_retweeted": posts.MOST_RETWEETED_SQL,
        "retweet_delay": posts.RETWEET_DELAY_SQL,
        "retweet_share": posts.RETWEET_SHARE_SQL,
        "post_reach": posts.POST_REACH_SQL,
        "coordinated_retweets": posts.COORDINATED_RETWEETS_SQL,
        "moment_keywords": posts.MOMENT_KEYWORDS_SQL,
        "replay_archive": posts.REPLAY_ARCHIVE_SQL,
        "read_language_map": stream_tables.READ_LANGUAGE_MAP_SQL,
        "language_name_counts": stream_tables.LANGUAGE_NAME_COUNTS_SQL,
        "unmapped_language_codes": stream_tables.UNMAPPED_LANGUAGE_CODES_SQL,
        "explode_hashtags": stream_tables.EXPLODE_HASHTAGS_SQL,
        "hashtag_counts": stream_tables.HASHTAG_COUNTS_SQL,
        "hashtag_language_mix": stream_tables.HASHTAG_LANGUAGE_MIX_SQL,
        "hashtag_pairs": stream_tables.HASHTAG_PAIRS_SQL,
        "hashtag_table_audit": stream_tables.HASHTAG_TABLE_AUDIT_SQL,
        "top_hashtags": stream_tables.TOP_HASHTAGS_SQL,
        "top_hashtags_per_language": stream_tables.TOP_HASHTAGS_PER_LANGUAGE_SQL,
        "upsert_hashtags": stream_tables.UPSERT_HASHTAGS_SQL,
        "late_posts": stream_tables.LATE_POSTS_SQL,
        "duplicate_deliveries": stream_tables.DUPLICATE_DELIVERIES_SQL,
        "stream_volume_zero_filled": stream_tables.STREAM_VOLUME_ZERO_FILLED_SQL,
        "sliding_language_counts_with_expiry": stream_tables.SLIDING_LANGUAGE_COUNTS_WITH_EXPIRY_SQL,
        "tumbling_count": streams.TUMBLING_COUNT_SQL,
        "sliding_count": streams.SLIDING_COUNT_SQL,
        "stream_volume": streams.STREAM_VOLUME_SQL,
        "arrival_time_volume": streams.ARRIVAL_TIME_VOLUME_SQL,
        "tumbling_language_counts": streams.TUMBLING_LANGUAGE_COUNTS_SQL,
        "sliding_language_counts": streams.SLIDING_LANGUAGE_COUNTS_SQL,
        "arrival_time_language_counts": streams.ARRIVAL_TIME_LANGUAGE_COUNTS_SQL,
        "stream_top_languages": streams.STREAM_TOP_LANGUAGES_SQL,
        "stream_top_languages_by_arrival": streams.STREAM_TOP_LANGUAGES_BY_ARRIVAL_SQL,
        "stream_window_top_languages": streams.STREAM_WINDOW_TOP_LANGUAGES_SQL,
        "live_rankings": streams.LIVE_RANKINGS_SQL,
        "window_hashtag_counts": streams.WINDOW_HASHTAG_COUNTS_SQL,
        "trending_hashtags": streams.TRENDING_HASHTAGS_SQL,
        "running_user_counts": streams.RUNNING_USER_COUNTS_SQL,
        "stream_top_users": streams.STREAM_TOP_USERS_SQL,
        "top_users_per_language": streams.TOP_USERS_PER_LANGUAGE_SQL,
        "land_post_stream": streams.LAND_POST_STREAM_SQL,
        "stream_language_export": streams.STREAM_LANGUAGE_EXPORT_SQL,
        "stream_hashtags": streams.STREAM_HASHTAGS_SQL,
        "top_hashtags_after_stream": streams.TOP_HASHTAGS_AFTER_STREAM_SQL,
        "hashtag_posts": streams.HASHTAG_POSTS_SQL,
    }
