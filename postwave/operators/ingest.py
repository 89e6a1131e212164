"""Per-file ingest reports over landed post lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_stats(flags: DataFrame, kept: str = "kept") -> DataFrame:
    """``(file_name, lines_read, posts_kept)`` for every input file.

    ``flags`` has one row per landed line with ``file_name`` and a boolean
    ``kept`` column.  Every line counts as read, blank and malformed ones
    included; files that keep nothing still get a row.  The counts are
    partial aggregates, so a large file never gathers its lines in one task.
    """
    return flags.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col(kept)).alias("posts_kept"),
    )


def kept_flags(validated: DataFrame, lang: str) -> DataFrame:
    """``(file_name, kept)``: a line is kept when valid and in ``lang`` exactly."""
    return validated.select(
        "file_name", (F.col("reason").isNull() & (F.col("language") == F.lit(lang))).alias("kept")
    )


def ingest_stats_by_language(validated: DataFrame) -> DataFrame:
    """``(file_name, language, lines_read, posts_kept)`` for every language in every file.

    One aggregate over (file, language of valid posts or null), then each
    file's line total is summed over its few language rows.
    """
    language = F.when(F.col("reason").isNull(), F.col("language"))
    per_code = validated.groupBy("file_name", language.alias("language")).agg(
        F.count(F.lit(1)).alias("lines"),
    )
    whole_file = Window.partitionBy("file_name")
    return (
        per_code.withColumn("lines_read", F.sum("lines").over(whole_file).cast("bigint"))
        .where(F.col("language").isNotNull())
        .select("file_name", "language", "lines_read", F.col("lines").alias("posts_kept"))
    )
