"""Batch jobs over the stream-post table, the language lookup and the hashtag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import hashtags, languages, lateness, windows
from postwave.plans import sql_parts, tables
from postwave.session import output_dir


def read_language_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language lookup split into ``(line_no, code, language_name)``."""
    return tables.language_map(spark, table_dir)


def language_name_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream posts per language name through the lookup."""
    return languages.language_name_counts(tables.stream_posts(spark, table_dir), tables.language_map(spark, table_dir))


def unmapped_language_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream language codes (null included) the lookup cannot name, with their rows."""
    return languages.unmapped_language_codes(
        tables.stream_posts(spark, table_dir), tables.language_map(spark, table_dir)
    )


def explode_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per hashtag occurrence of stream posts with a language and a tag list."""
    return hashtags.explode_hashtags(tables.stream_posts(spark, table_dir))


def hashtag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and sorted id list per hashtag and language over the stream table."""
    return hashtags.hashtag_counts(tables.stream_posts(spark, table_dir))


def hashtag_language_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the uses of every hashtag split across language codes."""
    return hashtags.hashtag_language_mix(tables.stream_posts(spark, table_dir))


def hashtag_pairs(spark: SparkSession, table_dir: str, lang: str = "en") -> DataFrame:
    """Hashtags used together in posts of ``lang``, and how closely each pair belongs together."""
    return hashtags.hashtag_pairs(tables.stream_posts(spark, table_dir), lang)


def hashtag_table_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored hashtag rows whose counter disagrees with their list, or whose list repeats an id."""
    return hashtags.hashtag_table_audit(tables.hashtag_items(spark, table_dir))


def top_hashtags(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` most-used hashtags of ``lang`` in the stored table, by stored counter."""
    return hashtags.top_hashtags(tables.hashtag_items(spark, table_dir), lang, k, count="counter")


def top_hashtags_per_language(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-used hashtags of every language in the stored table."""
    return hashtags.top_hashtags_per_language(tables.hashtag_items(spark, table_dir), k, count="counter")


def upsert_hashtags(spark: SparkSession, table_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Merge the stream posts received in ``[start, end)`` into a copy of the stored table.

    The batch is applied under an identity made from its bounds, so running
    it again on the same store doesn't count it twice.  Without an ``end`` the
    batch grows with the stream, and each run replaces what the last one added.
    """
    store = output_dir(spark, "upsert_hashtags")
    hashtags.create_hashtag_store(tables.hashtag_items(spark, table_dir), store)
    batch = tables.stream_posts(spark, table_dir)
    if start is not None:
        batch = batch.where(F.col("received_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        batch = batch.where(F.col("received_at") < F.lit(end).cast("timestamp"))
    identity = f"manual-{start or 'begin'}-{end or 'end'}"
    apply = hashtags.replace_hashtags if end is None else hashtags.upsert_hashtags
    apply(batch, store, identity)
    return hashtags.read_hashtag_table(spark, store)


def late_posts(spark: SparkSession, table_dir: str, delay_s: int = 60) -> DataFrame:
    """Stream records more than ``delay_s`` behind the event time already seen on arrival."""
    return lateness.late_posts(tables.stream_posts(spark, table_dir), delay_s)


def stream_volume_zero_filled(spark: SparkSession, table_dir: str, size_s: int = 5) -> DataFrame:
    """Posts per tumbling window of event time, empty windows reported as zero."""
    counts = windows.tumbling_count(tables.stream_posts(spark, table_dir), size_s)
    return windows.zero_fill_windows(counts, size_s, count="posts")


def sliding_language_counts_with_expiry(spark: SparkSession, table_dir: str, size_s: int = 60,
                                        slide_s: int = 20) -> DataFrame:
    """Sliding-window language counts that keep listing a language with zero after it leaves."""
    joined = languages.join_language_names(tables.stream_posts(spark, table_dir), tables.language_map(spark, table_dir))
    counts = windows.sliding_language_counts(joined, size_s, slide_s)
    return windows.with_expiry_zeros(counts, slide_s)


def duplicate_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream records delivered more than once, with how far apart the copies arrived."""
    return lateness.duplicate_deliveries(tables.stream_posts(spark, table_dir))


# ------------------------------------------------------------------ reference SQL

READ_LANGUAGE_MAP_SQL = sql_parts.LANGUAGE_MAP

LANGUAGE_NAME_COUNTS_SQL = f"""
SELECT language_name, count(*) AS posts FROM ({sql_parts.NAMED_STREAM_POSTS}) n GROUP BY language_name
"""

UNMAPPED_LANGUAGE_CODES_SQL = f"""
SELECT language, count(*) AS posts FROM stream_posts s
WHERE NOT EXISTS (SELECT 1 FROM ({sql_parts.LANGUAGE_MAP}) m WHERE m.code = s.language)
GROUP BY language
"""

EXPLODE_HASHTAGS_SQL = sql_parts.HASHTAG_OCCURRENCES

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, language, count(*) AS count, list_sort(list(tweet_id)) AS tweet_ids
FROM ({sql_parts.HASHTAG_OCCURRENCES}) o GROUP BY hashtag, language
"""

HASHTAG_TABLE_AUDIT_SQL = """
SELECT hashtag, language, counter, CAST(len(tweet_ids) AS BIGINT) AS list_size,
       CAST(len(list_distinct(tweet_ids)) AS BIGINT) AS distinct_ids
FROM hashtag_items
WHERE counter <> len(tweet_ids) OR len(list_distinct(tweet_ids)) < len(tweet_ids)
"""

TOP_HASHTAGS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, hashtag, language, count
FROM (SELECT hashtag, language, counter AS count, row_number() OVER (ORDER BY counter DESC, hashtag) AS rank
      FROM hashtag_items WHERE language = 'en') r
WHERE rank <= 10
"""

TOP_HASHTAGS_PER_LANGUAGE_SQL = """
SELECT language, CAST(rank AS INTEGER) AS rank, hashtag, count
FROM (SELECT hashtag, language, counter AS count,
             row_number() OVER (PARTITION BY language ORDER BY counter DESC, hashtag) AS rank
      FROM hashtag_items) r
WHERE rank <= 10
"""

UPSERT_HASHTAGS_SQL = sql_parts.HASHTAG_TABLE_AFTER_STREAM

LATE_POSTS_SQL = """
SELECT s.tweet_id, s.user_name, s.language, s.ts, s.received_at,
       (a.seen_us - epoch_us(s.ts)) // 1000 AS behind_ms
FROM stream_posts s
JOIN (SELECT received_at,
             max(max_us) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
      FROM (SELECT received_at, max(epoch_us(ts)) AS max_us FROM stream_posts GROUP BY received_at) i) a
  ON a.received_at = s.received_at
WHERE a.seen_us IS NOT NULL AND epoch_us(s.ts) < a.seen_us - 60000000
"""

STREAM_VOLUME_ZERO_FILLED_SQL = """
SELECT to_timestamp(b * 5) AS window_start, to_timestamp(b * 5 + 5) AS window_end, coalesce(c.posts, 0) AS posts
FROM (SELECT unnest(generate_series(min(epoch_us(ts)) // 5000000, max(epoch_us(ts)) // 5000000)) AS b
      FROM stream_posts) g
LEFT JOIN (SELECT epoch_us(ts) // 5000000 AS cb, count(*) AS posts FROM stream_posts GROUP BY cb) c ON c.cb = g.b
"""

SLIDING_LANGUAGE_COUNTS_WITH_EXPIRY_SQL = f"""
WITH counts AS ({sql_parts.sliding('ts', 60, 20, sql_parts.NAMED_STREAM_POSTS, keys='language_name')}),
     firsts AS (SELECT language_name, min(epoch_us(window_start)) // 1000000 AS first_s FROM counts GROUP BY language_name),
     grid AS (SELECT language_name,
                     unnest(generate_series(first_s, (SELECT max(epoch_us(window_start)) // 1000000 FROM counts), 20)) AS ws
              FROM firsts)
SELECT to_timestamp(g.ws) AS window_start, to_timestamp(g.ws + 60) AS window_end, g.language_name,
       coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c
  ON c.language_name = g.language_name AND epoch_us(c.window_start) // 1000000 = g.ws
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT tweet_id, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS spread_ms
FROM stream_posts GROUP BY tweet_id HAVING count(*) > 1
"""

HASHTAG_LANGUAGE_MIX_SQL = f"""
SELECT hashtag, language, uses, uses / sum(uses) OVER (PARTITION BY hashtag) AS share,
       count(*) OVER (PARTITION BY hashtag) AS languages
FROM (SELECT hashtag, language, count(*) AS uses FROM ({sql_parts.HASHTAG_OCCURRENCES}) o GROUP BY hashtag, language) u
"""

HASHTAG_PAIRS_SQL = """
WITH tags AS (SELECT DISTINCT post, tag
              FROM (SELECT post, unnest(hashtags) AS tag
                    FROM (SELECT row_number() OVER () AS post, hashtags FROM stream_posts WHERE language = 'en') p) t
              WHERE tag <> ''),
     uses AS (SELECT tag, count(*) AS posts FROM tags GROUP BY tag)
SELECT p.tag_a, p.tag_b, p.posts, a.posts AS posts_a, b.posts AS posts_b, p.posts / (a.posts + b.posts - p.posts) AS overlap
FROM (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
      FROM tags a JOIN tags b ON a.post = b.post AND a.tag < b.tag GROUP BY a.tag, b.tag) p
JOIN uses a ON a.tag = p.tag_a JOIN uses b ON b.tag = p.tag_b
"""
