"""Streaming jobs over the stream-post table, run to completion.

Each job reads ``stream_posts`` as a stream (files in arrival order), runs
with a checkpoint in a fresh folder below the working folder, processes
everything that has landed, and returns its result table.  Calling the
underlying :mod:`postwave.streaming.jobs` functions again with the same
folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import hashtags as hashtag_ops
from postwave.operators.ranking import top_k_per_group
from postwave.plans import sql_parts, tables
from postwave.schemas import STREAM_POST
from postwave.session import output_dir
from postwave.sources.stream import read_post_stream
from postwave.sources.tables import table_path
from postwave.streaming import jobs
from postwave.streaming.jobs import WindowCountJob
from postwave.streaming.leaderboard import Leaderboard
from postwave.streaming.live import read_live_rankings, run_live_rankings
from postwave.streaming.report import read_report


def post_stream(spark: SparkSession, table_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream-post table read as a stream."""
    return read_post_stream(spark, table_path(table_dir, "stream_posts"), max_files_per_trigger)


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = output_dir(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def _joined_schema(spark: SparkSession, table_dir: str):
    return jobs.language_rows(spark.createDataFrame([], STREAM_POST), tables.language_map(spark, table_dir)).schema


def _window_counts(spark: SparkSession, table_dir: str, job_name: str, job: WindowCountJob,
                   by_language: bool = False) -> DataFrame:
    """Run one windowed count over the stream and return its current table."""
    out, checkpoint = _folders(spark, job_name)
    stream = post_stream(spark, table_dir)
    schema = STREAM_POST
    if by_language:
        lang_map = tables.language_map(spark, table_dir)
        stream = jobs.language_rows(stream, lang_map)
        schema = _joined_schema(spark, table_dir)
    job.run(stream, out, checkpoint)
    return job.read(spark, out, schema)


# ----------------------------------------------------------------- post volume


def tumbling_count(spark: SparkSession, table_dir: str, size_s: int = 5) -> DataFrame:
    """Total posts per tumbling window of event time."""
    return _window_counts(spark, table_dir, "tumbling_count", WindowCountJob(size_s, count="posts"))


def sliding_count(spark: SparkSession, table_dir: str, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Total posts per sliding window of event time."""
    return _window_counts(spark, table_dir, "sliding_count", WindowCountJob(size_s, slide_s, count="posts"))


def stream_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Post totals per 5-second window and per 15-second window sliding by 5 seconds."""
    short = tumbling_count(spark, table_dir, 5).withColumn("window_seconds", F.lit(5))
    long = sliding_count(spark, table_dir, 15, 5).withColumn("window_seconds", F.lit(15))
    return short.unionByName(long).select("window_seconds", "window_start", "window_end", "posts")


def arrival_time_volume(spark: SparkSession, table_dir: str, size_s: int = 5) -> DataFrame:
    """Posts per tumbling window of arrival time."""
    job = WindowCountJob(size_s, time_col="received_at", count="posts")
    return _window_counts(spark, table_dir, "arrival_time_volume", job)


# ----------------------------------------------------------------- language counts and rankings


def tumbling_language_counts(spark: SparkSession, table_dir: str, size_s: int = 20) -> DataFrame:
    """Posts per language name in each tumbling window of event time."""
    job = WindowCountJob(size_s, keys=["language_name"])
    return _window_counts(spark, table_dir, "tumbling_language_counts", job, by_language=True)


def sliding_language_counts(spark: SparkSession, table_dir: str, size_s: int = 60, slide_s: int = 20) -> DataFrame:
    """Posts per language name in each sliding window of event time."""
    job = WindowCountJob(size_s, slide_s, keys=["language_name"])
    return _window_counts(spark, table_dir, "sliding_language_counts", job, by_language=True)


def arrival_time_language_counts(spark: SparkSession, table_dir: str, size_s: int = 20) -> DataFrame:
    """Posts per language name in each tumbling window of arrival time."""
    job = WindowCountJob(size_s, keys=["language_name"], time_col="received_at")
    return _window_counts(spark, table_dir, "arrival_time_language_counts", job, by_language=True)


def _window_rankings(spark: SparkSession, table_dir: str, job_name: str, job: WindowCountJob, k: int) -> DataFrame:
    """Count languages per window and rank, after every trigger, the windows it changed; the last rankings.

    A late row corrects the ranking of its window in the trigger that reads it.
    """
    run = output_dir(spark, job_name)
    board = _window_board(spark, table_dir, job, f"{run}/board", k)
    stream = jobs.language_rows(post_stream(spark, table_dir), tables.language_map(spark, table_dir))
    job.run(stream, f"{run}/out", f"{run}/checkpoint", on_batch=board.updater())
    return board.current().select("window_start", "window_end", "rank", "language_name", "count")


def _window_board(spark: SparkSession, table_dir: str, job: WindowCountJob, board_dir: str, k: int) -> Leaderboard:
    counts_schema = job.aggregate(spark.createDataFrame([], _joined_schema(spark, table_dir))).schema
    return Leaderboard(spark, board_dir, counts_schema, ["language_name"], k, group=["window_start", "window_end"])


def stream_top_languages(spark: SparkSession, table_dir: str, k: int = 10, size_s: int = 20) -> DataFrame:
    """The ``k`` language names with the most posts in each tumbling window of event time."""
    return _window_rankings(spark, table_dir, "stream_top_languages", WindowCountJob(size_s, keys=["language_name"]), k)


def stream_top_languages_by_arrival(spark: SparkSession, table_dir: str, k: int = 10, size_s: int = 20) -> DataFrame:
    """The ``k`` language names with the most posts in each tumbling window of arrival time."""
    job = WindowCountJob(size_s, keys=["language_name"], time_col="received_at")
    return _window_rankings(spark, table_dir, "stream_top_languages_by_arrival", job, k)


def stream_window_top_languages(spark: SparkSession, table_dir: str, k: int = 15) -> DataFrame:
    """Two rankings every 20 seconds: over the last 20 and the last 60 seconds.

    The two rankings are separate streams with their own checkpoints and
    outputs, so each restarts on its own.
    """
    rankings = [
        _window_rankings(spark, table_dir, f"stream_window_top_languages_{size_s}", job, k).withColumn("window_seconds", F.lit(size_s))
        for size_s, job in ((20, WindowCountJob(20, keys=["language_name"])), (60, WindowCountJob(60, 20, keys=["language_name"])))]
    return rankings[0].unionByName(rankings[1]).select(
        "window_seconds", "window_start", "window_end", "rank", "language_name", "count"
    )


def _live_rankings(spark: SparkSession, table_dir: str, job_name: str, **options) -> str:
    run = output_dir(spark, job_name)
    run_live_rankings(post_stream(spark, table_dir), tables.language_map(spark, table_dir), f"{run}/out", f"{run}/checkpoint", **options)
    return f"{run}/out"


def live_rankings(spark: SparkSession, table_dir: str, lang: str = "en") -> DataFrame:
    """Languages over 20 and 60 seconds, post volumes over 5 and 15 seconds and top users of ``lang``, as they stand now."""
    return read_live_rankings(spark, _live_rankings(spark, table_dir, "live_rankings", lang=lang))


def stream_console_report(spark: SparkSession, table_dir: str, lang: str = "en", shown: int = 10) -> DataFrame:
    """Print, on every trigger, a time header and the first rows of each live ranking; returns the printed lines."""
    return read_report(spark, _live_rankings(spark, table_dir, "stream_console_report", lang=lang, shown=shown) + "/printed")


# ----------------------------------------------------------------- hashtags per window


def window_hashtag_counts(spark: SparkSession, table_dir: str, size_s: int = 60) -> DataFrame:
    """Hashtag occurrences per language in each tumbling window of event time."""
    out, checkpoint = _folders(spark, "window_hashtag_counts")
    job = WindowCountJob(size_s, keys=["hashtag", "language"])
    rows = hashtag_ops.explode_hashtags(post_stream(spark, table_dir))
    job.run(rows, out, checkpoint)
    schema = hashtag_ops.explode_hashtags(spark.createDataFrame([], STREAM_POST)).schema
    return job.read(spark, out, schema)


def trending_hashtags(spark: SparkSession, table_dir: str, k: int = 5, size_s: int = 60) -> DataFrame:
    """The ``k`` most-used hashtags of each language in each minute of event time, ranked."""
    counts = window_hashtag_counts(spark, table_dir, size_s)
    ranked = top_k_per_group(counts, ["window_start", "language"], ["hashtag"], k)
    return ranked.select("window_start", "window_end", "language", "rank", "hashtag", "count")


# ----------------------------------------------------------------- running user counts


def _running(spark: SparkSession, table_dir: str, job_name: str, build, on_batch=None, run: str | None = None):
    run = run or output_dir(spark, job_name)
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    jobs.run_running_counts(build(post_stream(spark, table_dir)), out, checkpoint, on_batch=on_batch)
    schema = build(spark.createDataFrame([], STREAM_POST)).schema
    return jobs.read_running_counts(spark, out, ["user_name", "language"], schema)


def running_user_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative posts per user name and language code since the stream began."""
    return _running(spark, table_dir, "running_user_counts", jobs.running_user_counts)


def _with_board(spark: SparkSession, table_dir: str, job_name: str, build, k: int, group=None, derive=None):
    """Run running counts with a live top-k board updated after every trigger; return the last board."""
    run = output_dir(spark, job_name)
    counts_schema = build(spark.createDataFrame([], STREAM_POST)).schema
    board = Leaderboard(spark, f"{run}/board", counts_schema, ["user_name", "language"], k, group=group, derive=derive)
    _running(spark, table_dir, job_name, build, on_batch=board.updater(), run=run)
    return board.current()


def stream_top_users(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 20) -> DataFrame:
    """The ``k`` named users with the most posts in ``lang`` (ignoring case) since the stream began.

    The board is kept up to date after every trigger from the previous board
    and the counts that changed.
    """
    board = _with_board(spark, table_dir, "stream_top_users", lambda s: jobs.language_user_counts(s, lang), k)
    return board.select("rank", "count", "user_name", "language")


def top_users_per_language(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """For every lower-cased language, the ``k`` named users with the most posts."""
    board = _with_board(
        spark, table_dir, "top_users_per_language", jobs.all_language_user_counts, k,
        group=["lang_group"], derive=lambda df: df.withColumn("lang_group", F.lower("language")),
    )
    return board.select("lang_group", "rank", "user_name", "language", "count")


# ----------------------------------------------------------------- landing and exports


def land_post_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land every stream record exactly once in a durable table and read it back."""
    out, checkpoint = _folders(spark, "land_post_stream")
    jobs.land_posts(post_stream(spark, table_dir), out, checkpoint)
    return spark.read.parquet(out)


def stream_language_export(spark: SparkSession, table_dir: str, lang: str = "en") -> DataFrame:
    """Continuously export the stream records of ``lang`` into a folder; read the folder back."""
    out, checkpoint = _folders(spark, "stream_language_export")
    jobs.export_language(post_stream(spark, table_dir), lang, out, checkpoint)
    return spark.read.parquet(out)


# ----------------------------------------------------------------- durable hashtag table


def _hashtag_store(spark: SparkSession, table_dir: str) -> str:
    """Start a store from the stored hashtag table and add the whole stream to it."""
    run = output_dir(spark, "stream_hashtags")
    store = f"{run}/store"
    hashtag_ops.create_hashtag_store(tables.hashtag_items(spark, table_dir), store)
    jobs.stream_hashtags(post_stream(spark, table_dir), store, f"{run}/checkpoint")
    return store


def stream_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hashtag table after every stream post's hashtags were added to it."""
    return hashtag_ops.read_hashtag_table(spark, _hashtag_store(spark, table_dir))


def top_hashtags_after_stream(spark: SparkSession, table_dir: str, lang: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` most-used hashtags of ``lang`` once the whole stream is in the table."""
    store = _hashtag_store(spark, table_dir)
    return hashtag_ops.top_hashtags(hashtag_ops.read_hashtag_counts(spark, store), lang, k)


def hashtag_posts(spark: SparkSession, table_dir: str, hashtag: str = "VoteNow", lang: str = "en") -> DataFrame:
    """The posts stored for one hashtag and language after the stream."""
    store = _hashtag_store(spark, table_dir)
    return hashtag_ops.hashtag_posts(spark, store, hashtag, lang)


# ------------------------------------------------------------------ reference SQL

TUMBLING_COUNT_SQL = sql_parts.tumbling("ts", 5, count="posts")

SLIDING_COUNT_SQL = sql_parts.sliding("ts", 15, 5, count="posts")

STREAM_VOLUME_SQL = f"""
SELECT 5 AS window_seconds, * FROM ({TUMBLING_COUNT_SQL}) a
UNION ALL
SELECT 15 AS window_seconds, * FROM ({SLIDING_COUNT_SQL}) b
"""

ARRIVAL_TIME_VOLUME_SQL = sql_parts.tumbling("received_at", 5, count="posts")

TUMBLING_LANGUAGE_COUNTS_SQL = sql_parts.tumbling("ts", 20, sql_parts.NAMED_STREAM_POSTS, keys="language_name")

SLIDING_LANGUAGE_COUNTS_SQL = sql_parts.sliding("ts", 60, 20, sql_parts.NAMED_STREAM_POSTS, keys="language_name")

ARRIVAL_TIME_LANGUAGE_COUNTS_SQL = sql_parts.tumbling(
    "received_at", 20, sql_parts.NAMED_STREAM_POSTS, keys="language_name"
)

STREAM_TOP_LANGUAGES_SQL = sql_parts.ranked_windows(TUMBLING_LANGUAGE_COUNTS_SQL, 10)

STREAM_TOP_LANGUAGES_BY_ARRIVAL_SQL = sql_parts.ranked_windows(ARRIVAL_TIME_LANGUAGE_COUNTS_SQL, 10)

STREAM_WINDOW_TOP_LANGUAGES_SQL = f"""
SELECT 20 AS window_seconds, * FROM ({sql_parts.ranked_windows(TUMBLING_LANGUAGE_COUNTS_SQL, 15)}) a
UNION ALL
SELECT 60 AS window_seconds, * FROM ({sql_parts.ranked_windows(SLIDING_LANGUAGE_COUNTS_SQL, 15)}) b
"""

WINDOW_HASHTAG_COUNTS_SQL = sql_parts.tumbling("ts", 60, sql_parts.HASHTAG_OCCURRENCES, keys="hashtag, language")

RUNNING_USER_COUNTS_SQL = """
SELECT user_name, language, count(*) AS count FROM stream_posts WHERE user_name IS NOT NULL GROUP BY user_name, language
"""

STREAM_TOP_USERS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, count, user_name, language
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, user_name, language) AS rank
      FROM (SELECT user_name, language, count(*) AS count FROM stream_posts
            WHERE lower(language) = 'en' AND user_name IS NOT NULL AND user_name <> ''
            GROUP BY user_name, language) c) r
WHERE rank <= 20
"""

TOP_USERS_PER_LANGUAGE_SQL = """
SELECT lang_group, CAST(rank AS INTEGER) AS rank, user_name, language, count
FROM (SELECT *, row_number() OVER (PARTITION BY lang_group ORDER BY count DESC, user_name, language) AS rank
      FROM (SELECT lower(language) AS lang_group, user_name, language, count(*) AS count FROM stream_posts
            WHERE language IS NOT NULL AND user_name IS NOT NULL AND user_name <> ''
            GROUP BY user_name, language) c) r
WHERE rank <= 20
"""

LAND_POST_STREAM_SQL = "SELECT tweet_id, user_name, language, hashtags, ts, received_at FROM stream_posts"

STREAM_LANGUAGE_EXPORT_SQL = f"{LAND_POST_STREAM_SQL} WHERE language = 'en'"

STREAM_HASHTAGS_SQL = sql_parts.HASHTAG_TABLE_AFTER_STREAM

TOP_HASHTAGS_AFTER_STREAM_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, hashtag, language, count
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, hashtag) AS rank
      FROM ({sql_parts.HASHTAG_TABLE_AFTER_STREAM}) t WHERE language = 'en') r
WHERE rank <= 10
"""

HASHTAG_POSTS_SQL = f"""
SELECT unnest(tweet_ids) AS tweet_id
FROM ({sql_parts.HASHTAG_TABLE_AFTER_STREAM}) t WHERE hashtag = 'VoteNow' AND language = 'en'
"""

TRENDING_HASHTAGS_SQL = f"""
SELECT window_start, window_end, language, CAST(rank AS INTEGER) AS rank, hashtag, count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, language ORDER BY count DESC, hashtag) AS rank
      FROM ({WINDOW_HASHTAG_COUNTS_SQL}) c) r
WHERE rank <= 5
"""

_NEWEST = "SELECT max(epoch_us(ts)) // 1000000 // 20 * 20 + 20 AS t20, max(epoch_us(ts)) // 1000000 // 5 * 5 + 5 AS t5 FROM stream_posts"

LIVE_RANKINGS_SQL = f"""
SELECT 'languages_' || window_seconds || 's' AS report, window_end, rank, language_name AS name, NULL AS language, count
FROM ({STREAM_WINDOW_TOP_LANGUAGES_SQL}) l JOIN ({_NEWEST}) n ON epoch_us(window_end) = t20 * 1000000
UNION ALL
SELECT 'volume_' || window_seconds || 's', window_end, 1, NULL, NULL, posts
FROM ({STREAM_VOLUME_SQL}) v JOIN ({_NEWEST}) n ON epoch_us(window_end) = t5 * 1000000
UNION ALL
SELECT 'users', NULL, rank, user_name, language, count FROM ({STREAM_TOP_USERS_SQL}) u
"""
