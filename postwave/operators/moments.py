"""Words that set a moment of the broadcast apart from the rest of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import tokenize
from postwave.operators.filters import filter_language, filter_originals
from postwave.operators.ranking import top_k_per_group
from postwave.session import new_run_dir

# The milliseconds of the years 1 to 9999, which a timestamp can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def log_likelihood(both: Column, row: Column, column: Column, total: Column) -> Column:
    """How far two properties are from independent: ``both`` have the two, ``row`` the one, ``column`` the other."""
    def part(seen: Column, of_row: Column, of_column: Column) -> Column:
        seen = seen.cast("double")
        return F.when(seen > 0, seen * F.ln(seen * total / (of_row.cast("double") * of_column))).otherwise(0.0)

    return 2 * (part(both, row, column) + part(row - both, row, total - column)
                + part(column - both, total - row, column) + part(total - row - column + both, total - row, total - column))


def moment_keywords(posts: DataFrame, lang: str = "en", k: int = 10, minutes: int = 5) -> DataFrame:
    """The ``k`` words most typical of each window of ``minutes``, among original posts of ``lang``.

    Columns: ``window_start``, ``rank``, ``word``, ``posts`` (in the window,
    with the word), ``total_posts`` (with the word at any time) and ``score``,
    the log-likelihood ratio of word and window, rounded to nine decimals so
    that equal ones tie.  Only words that are more
    common in the window than overall count; a post counts once a word.

    Texts are read once, into a table of counts by window and word.  A word
    found everywhere has a row for each window there, so it isn't a hot key.
    """
    spark = posts.sparkSession
    size = minutes * 60_000
    dated = filter_originals(filter_language(posts, lang)).where(F.col("timestamp_ms").between(FIRST_MS, LAST_MS))
    # The null beside the words counts the posts themselves.
    words = F.array_append(F.array_remove(F.array_distinct(tokenize(F.col("text"))), ""), F.lit(None).cast("string"))
    path = new_run_dir(spark, "moment_words")
    (dated.select((F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(size))).alias("start"), F.explode(words).alias("word"))
     .groupBy("start", "word").agg(F.count(F.lit(1)).alias("posts")).write.parquet(path))
    counts = spark.read.parquet(path)

    windows = counts.where("word is null").select("start", F.col("posts").alias("window_posts"))
    everything = F.lit(windows.agg(F.sum("window_posts")).first()[0] or 0).cast("long")
    found = counts.where("word is not null")
    totals = found.groupBy("word").agg(F.sum("posts").alias("total_posts"))
    scored = (
        found.join(totals, "word").join(windows, "start")
        .where(F.col("posts").cast("decimal(19,0)") * everything.cast("decimal(19,0)")
               > F.col("total_posts").cast("decimal(19,0)") * F.col("window_posts").cast("decimal(19,0)"))
        .withColumn("score", F.round(log_likelihood(F.col("posts"), F.col("window_posts"), F.col("total_posts"), everything), 9)))
    return top_k_per_group(scored, ["start"], ["word"], k, count="score").select(
        F.timestamp_millis("start").alias("window_start"), "rank", "word", "posts", "total_posts", "score")
