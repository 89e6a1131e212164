"""Bigram and retweet jobs over the posts of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwave.operators import bigrams, coordination, influence, language_model, moments, retweets
from postwave.plans import sql_parts, tables
from postwave.operators.filters import filter_originals, filter_retweets
from postwave.operators.parse import parse_stream_records
from postwave.session import new_run_dir, output_dir
from postwave.schemas import EXTENDED_POST, STREAM_POST
from postwave.sinks.files import write_ranking
from postwave.sources.tables import table_path


def _save_ranking(spark: SparkSession, ranked: DataFrame, job: str, style: str) -> DataFrame:
    """Store a top-k result once, save it as ordered text lines, and return the stored rows."""
    run = output_dir(spark, job)
    ranked.write.mode("errorifexists").parquet(f"{run}/table")
    stored = spark.read.parquet(f"{run}/table")
    write_ranking(stored, f"{run}/text", style)
    return stored


def tokenize_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-case word tokens of every valid original post."""
    return bigrams.tokenize_posts(tables.extended_posts(spark, table_dir))


def post_bigrams(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every adjacent word pair of every valid original post, with its position."""
    return bigrams.post_bigrams(tables.extended_posts(spark, table_dir))


def bigram_counts(spark: SparkSession, table_dir: str, lang: str = "en") -> DataFrame:
    """Occurrences of every ordered word pair in original posts of ``lang``."""
    return bigrams.bigram_counts(tables.extended_posts(spark, table_dir), lang)


def top_bigrams(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` most frequent word pairs of ``lang``; also saved as ranked text lines."""
    ranked = bigrams.top_bigrams(tables.extended_posts(spark, table_dir), lang, k)
    return _save_ranking(spark, ranked, "top_bigrams", "bigram")


def top_bigrams_per_language(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent word pairs of every language code."""
    return bigrams.top_bigrams_per_language(tables.extended_posts(spark, table_dir), k)


def retweets_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retweets received per original author."""
    return retweets.retweets_per_user(tables.extended_posts(spark, table_dir))


def retweets_per_post(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retweets per original post and retweet text."""
    return retweets.retweets_per_post(tables.extended_posts(spark, table_dir))


def top_post_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every retweeted author's most-retweeted post and text, with the author's total."""
    return retweets.top_post_per_user(retweets.retweets_per_post(tables.extended_posts(spark, table_dir)))


def top_retweeted_authors(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors who received the most retweets."""
    return retweets.top_retweeted_authors(tables.extended_posts(spark, table_dir), k)


def retweets_of_top_authors(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Every retweet of the ``k`` most-retweeted authors, with the author's rank.

    The retweets are read twice (to rank authors, then to pick their rows),
    so they are parsed once into a table, of which the ranking reads one column.
    """
    path = new_run_dir(spark, "retweets")
    filter_retweets(tables.extended_posts(spark, table_dir)).write.parquet(path)
    return retweets.retweets_of_top_authors(spark.read.schema(EXTENDED_POST).parquet(path), k)


def most_retweeted(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Best post of each of the ``k`` most-retweeted authors; also saved as one text file."""
    ranked = retweets.most_retweeted(tables.extended_posts(spark, table_dir), k)
    return _save_ranking(spark, ranked, "most_retweeted", "retweeted_post")


def retweet_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every original post in the data: its retweets and the delay to the first and last."""
    return retweets.retweet_delay(tables.extended_posts(spark, table_dir))


def retweet_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per language code: valid posts, retweets, originals and the share of retweets."""
    return retweets.retweet_share(tables.extended_posts(spark, table_dir))


def post_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every retweeted post: the accounts that passed it on and their followers together."""
    return retweets.post_reach(tables.extended_posts(spark, table_dir))


def retweet_influence(spark: SparkSession, table_dir: str, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Accounts scored by who retweets them, and how influential those are."""
    return influence.retweet_influence(tables.extended_posts(spark, table_dir), rounds, damping)


def coordinated_retweets(spark: SparkSession, table_dir: str, seconds: int = 10, min_posts: int = 2) -> DataFrame:
    """Pairs of accounts that repeatedly retweet the same posts within ``seconds`` of each other."""
    return coordination.coordinated_retweets(tables.extended_posts(spark, table_dir), seconds, min_posts)


def moment_keywords(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10) -> DataFrame:
    """The words that set each five minutes of the broadcast apart from the rest of it."""
    return moments.moment_keywords(tables.extended_posts(spark, table_dir), lang, k)


def recover_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of undetermined original posts by their text, and of held-out ones as a check.

    The posts are parsed once into a table, since learning reads them more than once.
    """
    path = new_run_dir(spark, "originals")
    filter_originals(tables.extended_posts(spark, table_dir)).write.parquet(path)
    return language_model.recover_languages(spark.read.schema(EXTENDED_POST).parquet(path))


def replay_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed posts as stream records, in a table folder that the streaming jobs can read."""
    out = table_path(output_dir(spark, "replay_archive"), "stream_posts")
    parse_stream_records(tables.post_lines(spark, table_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(STREAM_POST).parquet(out)


# ------------------------------------------------------------------ reference SQL

TOKENIZE_POSTS_SQL = sql_parts.TOKENIZED

POST_BIGRAMS_SQL = sql_parts.BIGRAMS

BIGRAM_COUNTS_SQL = f"""
SELECT w1, w2, count(*) AS count FROM ({sql_parts.BIGRAMS}) b WHERE language = 'en' GROUP BY w1, w2
"""

TOP_BIGRAMS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, w1, w2, count
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, w1, w2) AS rank FROM ({BIGRAM_COUNTS_SQL}) c) r
WHERE rank <= 10
"""

TOP_BIGRAMS_PER_LANGUAGE_SQL = f"""
SELECT language, CAST(rank AS INTEGER) AS rank, w1, w2, count
FROM (SELECT *, row_number() OVER (PARTITION BY language ORDER BY count DESC, w1, w2) AS rank
      FROM (SELECT language, w1, w2, count(*) AS count FROM ({sql_parts.BIGRAMS}) b GROUP BY language, w1, w2) c) r
WHERE rank <= 10
"""

_RETWEETS = f"SELECT * FROM ({sql_parts.EXTENDED_POSTS}) p WHERE is_retweet"

RETWEETS_PER_USER_SQL = f"SELECT retweeted_user_id, count(*) AS retweets FROM ({_RETWEETS}) r GROUP BY retweeted_user_id"

RETWEETS_PER_POST_SQL = f"""
SELECT retweeted_user_id, retweeted_tweet_id, text, count(*) AS retweets
FROM ({_RETWEETS}) r GROUP BY retweeted_user_id, retweeted_tweet_id, text
"""

TOP_POST_PER_USER_SQL = f"""
SELECT p.retweeted_user_id, p.retweeted_tweet_id, p.text, p.retweets AS post_retweets, u.retweets
FROM (SELECT *, row_number() OVER (PARTITION BY retweeted_user_id
                                   ORDER BY retweets DESC, retweeted_tweet_id, text) AS pick
      FROM ({RETWEETS_PER_POST_SQL}) g) p
JOIN ({RETWEETS_PER_USER_SQL}) u ON u.retweeted_user_id = p.retweeted_user_id
WHERE p.pick = 1
"""

TOP_RETWEETED_AUTHORS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, retweeted_user_id, retweets
FROM (SELECT *, row_number() OVER (ORDER BY retweets DESC, retweeted_user_id) AS rank FROM ({RETWEETS_PER_USER_SQL}) u) r
WHERE rank <= 10
"""

RETWEETS_OF_TOP_AUTHORS_SQL = f"""
SELECT a.rank, r.tweet_id, r.text, r.user_id, r.user_name, r.followers_count, r.language, r.is_retweet,
       r.retweeted_user_id, r.retweeted_tweet_id, r.timestamp_ms
FROM ({_RETWEETS}) r JOIN ({TOP_RETWEETED_AUTHORS_SQL}) a ON a.retweeted_user_id = r.retweeted_user_id
"""

MOST_RETWEETED_SQL = f"""
SELECT a.rank, a.retweeted_user_id, a.retweets, t.retweeted_tweet_id, t.text, t.post_retweets
FROM ({TOP_RETWEETED_AUTHORS_SQL}) a JOIN ({TOP_POST_PER_USER_SQL}) t ON t.retweeted_user_id = a.retweeted_user_id
"""

RETWEET_DELAY_SQL = f"""
SELECT r.retweeted_tweet_id, r.retweeted_user_id, o.original_ms, r.retweets,
       r.first_ms - o.original_ms AS first_delay_ms, r.last_ms - o.original_ms AS last_delay_ms
FROM (SELECT retweeted_tweet_id, min(retweeted_user_id) AS retweeted_user_id, count(*) AS retweets,
             min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
      FROM ({_RETWEETS}) t GROUP BY retweeted_tweet_id) r
JOIN (SELECT tweet_id, min(timestamp_ms) AS original_ms
      FROM ({sql_parts.EXTENDED_POSTS}) p WHERE NOT is_retweet GROUP BY tweet_id) o
  ON o.tweet_id = r.retweeted_tweet_id
"""

RETWEET_SHARE_SQL = f"""
SELECT language, count(*) AS posts, count(*) FILTER (WHERE is_retweet) AS retweets,
       count(*) FILTER (WHERE NOT is_retweet) AS originals,
       CAST(count(*) FILTER (WHERE is_retweet) AS DOUBLE) / count(*) AS retweet_share
FROM ({sql_parts.EXTENDED_POSTS}) p GROUP BY language
"""

POST_REACH_SQL = f"""
SELECT retweeted_user_id, retweeted_tweet_id, count(*) AS retweeters, CAST(sum(followers) AS DECIMAL(38, 0)) AS reach
FROM (SELECT retweeted_user_id, retweeted_tweet_id, user_id, max(followers_count) AS followers
      FROM ({_RETWEETS}) r GROUP BY retweeted_user_id, retweeted_tweet_id, user_id) a
GROUP BY retweeted_user_id, retweeted_tweet_id
"""

COORDINATED_RETWEETS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id AS u, retweeted_tweet_id AS p, timestamp_ms AS t FROM ({_RETWEETS}) x),
     n AS (SELECT u, count(DISTINCT p) AS posts FROM r GROUP BY u)
SELECT a.u AS account_a, b.u AS account_b,
       count(DISTINCT a.p) FILTER (WHERE abs(CAST(a.t AS HUGEINT) - b.t) <= 10000) AS together, count(DISTINCT a.p) AS shared,
       min(na.posts) AS posts_a, min(nb.posts) AS posts_b
FROM r a JOIN r b ON a.p = b.p AND a.u < b.u JOIN n na ON na.u = a.u JOIN n nb ON nb.u = b.u
GROUP BY a.u, b.u HAVING together >= 2
"""

MOMENT_KEYWORDS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS id, timestamp_ms, text FROM ({sql_parts.EXTENDED_POSTS}) x
           WHERE NOT is_retweet AND language = 'en' AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999),
     t AS (SELECT id, CAST(floor(timestamp_ms / 300000) AS BIGINT) AS w,
                  string_split_regex(lower(regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                                     '[ \\t\\n\\r\\f\\x0B]+') AS tokens FROM p),
     n AS (SELECT w, CAST(count(*) AS DOUBLE) AS w_posts, CAST(sum(count(*)) OVER () AS DOUBLE) AS everything FROM t GROUP BY w),
     c AS (SELECT w, word, count(*) AS posts, CAST(sum(count(*)) OVER (PARTITION BY word) AS BIGINT) AS total_posts
           FROM (SELECT w, unnest(list_distinct(tokens)) AS word FROM t) e WHERE word <> '' GROUP BY w, word),
     g AS (SELECT w, word, posts, total_posts, unnest([
               [posts, w_posts, total_posts], [w_posts - posts, w_posts, everything - total_posts],
               [total_posts - posts, everything - w_posts, total_posts],
               [everything - w_posts - total_posts + posts, everything - w_posts, everything - total_posts]]) AS cell, everything
           FROM c JOIN n USING (w) WHERE posts * everything > total_posts * w_posts),
     s AS (SELECT w, word, posts, total_posts,
                  round(2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * everything / (cell[2] * cell[3])) ELSE 0 END), 9) AS score
           FROM g GROUP BY w, word, posts, total_posts)
SELECT to_timestamp(w * 300) AS window_start, CAST(rank AS INTEGER) AS rank, word, posts, total_posts, score
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY score DESC, word) AS rank FROM s) r WHERE rank <= 10
"""

REPLAY_ARCHIVE_SQL = f"""
SELECT tweet_id, user_name, language,
       CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN
           list_transform(list_filter(json_extract(j, '$.entities.hashtags[*]'), lambda t: json_type(t, '$.text') = 'VARCHAR'),
                          lambda t: json_extract_string(t, '$.text')) END AS hashtags,
       epoch_ms(timestamp_ms) AS ts, epoch_ms(timestamp_ms) AS received_at
FROM (SELECT *, CAST(line AS JSON) AS j FROM ({sql_parts.PARSED_LINES}) l) p
WHERE tweet_id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL
  AND language IS NOT NULL AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
"""
