"""Shared pieces of the reference SQL (DuckDB dialect).

The reference SQL states what each job returns over the input tables
registered as views (``post_lines``, ``stream_posts``, ``hashtag_items``,
``language_map``).  Tests run it in DuckDB and compare with the Spark jobs.
It is written independently of the Spark code: JSON rules use DuckDB's JSON
functions, windows use epoch arithmetic, running maxima use plain SQL
window frames.
"""

from __future__ import annotations


def long_field(path: str) -> str:
    """A required long: JSON integer, number truncated toward zero, or a digits-only string."""
    return f"""CASE
        WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT)
        WHEN json_type(j, '{path}') = 'DOUBLE'
            THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '{path}') AS DOUBLE)) AS BIGINT)
        WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '{path}'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT)
    END"""


def string_field(path: str) -> str:
    """A required string: JSON string, number or boolean as text."""
    return f"""CASE
        WHEN json_type(j, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
            THEN json_extract_string(j, '{path}')
    END"""


# Every landed line with its fields read by the validation rules (NULL when invalid).
PARSED_LINES = f"""
SELECT file_name, line_no, line,
    {long_field('$.id')} AS tweet_id,
    {string_field('$.text')} AS text,
    {long_field('$.user.id')} AS user_id,
    {string_field('$.user.name')} AS user_name,
    {long_field('$.user.followers_count')} AS followers_count,
    {string_field('$.lang')} AS language,
    coalesce(json_exists(j, '$.retweeted_status'), false) AS is_retweet,
    CASE WHEN json_exists(j, '$.retweeted_status') THEN {long_field('$.retweeted_status.user.id')} ELSE -1 END
        AS retweeted_user_id,
    CASE WHEN json_exists(j, '$.retweeted_status') THEN {long_field('$.retweeted_status.id')} ELSE -1 END
        AS retweeted_tweet_id,
    {long_field('$.timestamp_ms')} AS timestamp_ms
FROM (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
    FROM post_lines
) raw
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

# Valid six-column posts, with file_name kept.
POSTS = f"""
SELECT file_name, tweet_id, text, user_id, user_name, language, timestamp_ms
FROM ({PARSED_LINES}) parsed
WHERE tweet_id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL
  AND language IS NOT NULL AND timestamp_ms IS NOT NULL
"""

# Valid ten-column posts.
EXTENDED_POSTS = f"""
SELECT tweet_id, text, user_id, user_name, followers_count, language, is_retweet,
       retweeted_user_id, retweeted_tweet_id, timestamp_ms
FROM ({PARSED_LINES}) parsed
WHERE tweet_id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL
  AND followers_count IS NOT NULL AND language IS NOT NULL AND timestamp_ms IS NOT NULL
  AND retweeted_user_id IS NOT NULL AND retweeted_tweet_id IS NOT NULL
"""

# Tokens of valid original posts: trim U+0000..U+0020, lower-case, split on ASCII whitespace runs.
TOKENIZED = f"""
SELECT tweet_id, language,
    string_split_regex(lower(regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                       '[ \\t\\n\\r\\f\\x0B]+') AS tokens
FROM ({EXTENDED_POSTS}) p
WHERE NOT is_retweet
"""

# Adjacent word pairs of valid original posts.
BIGRAMS = f"""
SELECT tweet_id, language, CAST(i AS INTEGER) AS position, tokens[i] AS w1, tokens[i + 1] AS w2
FROM (SELECT tweet_id, language, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i FROM ({TOKENIZED}) t) s
"""

# The language lookup: fields 2 and 3 of each tab-separated line, trailing tabs ignored.
LANGUAGE_MAP = """
SELECT line_no, fields[2] AS code, fields[3] AS language_name
FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM language_map) m
"""

# Stream posts joined to every lookup row with exactly their code.
NAMED_STREAM_POSTS = f"""
SELECT s.*, m.language_name
FROM stream_posts s JOIN ({LANGUAGE_MAP}) m ON s.language = m.code
"""

# Hashtag occurrences of stream posts with a language and a tag list.
HASHTAG_OCCURRENCES = """
SELECT tweet_id, hashtag, language, ts
FROM (SELECT tweet_id, unnest(hashtags) AS hashtag, language, ts
      FROM stream_posts WHERE language IS NOT NULL AND hashtags IS NOT NULL) e
WHERE hashtag <> ''
"""

# The hashtag table after the whole stream: stored rows plus one contribution per occurrence.
HASHTAG_TABLE_AFTER_STREAM = f"""
SELECT hashtag, language, CAST(sum(n) AS BIGINT) AS count, list_sort(flatten(list(ids))) AS tweet_ids
FROM (
    SELECT hashtag, language, counter AS n, tweet_ids AS ids FROM hashtag_items
    UNION ALL
    SELECT hashtag, language, 1 AS n, [tweet_id] AS ids FROM ({HASHTAG_OCCURRENCES}) o
) c
GROUP BY hashtag, language
"""


def tumbling(time_col: str, size_s: int, source: str = "stream_posts", keys: str = "",
             count: str = "count") -> str:
    """Rows per epoch-aligned tumbling window of ``size_s`` (and ``keys``) over ``source``."""
    key_sel = f"{keys}, " if keys else ""
    key_grp = f", {keys}" if keys else ""
    return f"""
SELECT to_timestamp(b * {size_s}) AS window_start, to_timestamp(b * {size_s} + {size_s}) AS window_end,
       {key_sel}count(*) AS {count}
FROM (SELECT *, epoch_us({time_col}) // {size_s * 1_000_000} AS b FROM ({source}) s) w
GROUP BY b{key_grp}
"""


def sliding(time_col: str, size_s: int, slide_s: int, source: str = "stream_posts", keys: str = "",
            count: str = "count") -> str:
    """Rows per epoch-aligned sliding window: each row lies in ``size_s / slide_s`` windows."""
    key_sel = f"{keys}, " if keys else ""
    key_grp = f", {keys}" if keys else ""
    copies = size_s // slide_s
    return f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {size_s}) AS window_end,
       {key_sel}count(*) AS {count}
FROM (SELECT *, (epoch_us({time_col}) // {slide_s * 1_000_000} - o) * {slide_s} AS ws
      FROM (SELECT *, unnest(range({copies})) AS o FROM ({source}) s) c) w
GROUP BY ws{key_grp}
"""


def ranked_windows(counts: str, k: int) -> str:
    """The ``k`` best language names per window of a ``(window_start, window_end, language_name, count)`` table."""
    return f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, language_name, count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, language_name) AS rank
      FROM ({counts}) c) r
WHERE rank <= {k}
"""
