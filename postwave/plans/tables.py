"""Loading the input tables of a table folder, with their standard parsing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postwave.operators.parse import parse_extended_posts, parse_posts
from postwave.sources.language_map import read_language_map
from postwave.sources.lines import read_lines
from postwave.sources.tables import read_table, spread


def post_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw landed lines: ``file_name, line_no, line``, spread over the cluster's cores.

    Without a table ``post_lines``, the text files in the folder of that name are read.
    """
    try:
        lines = read_table(spark, table_dir, "post_lines")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        folder = f"{table_dir.rstrip('/')}/post_lines"
        lines = read_lines(spark, folder, root=folder)
    return spread(lines)


def posts(spark: SparkSession, table_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The six-column post table of the landed lines."""
    return parse_posts(post_lines(spark, table_dir), keep=keep)


def extended_posts(spark: SparkSession, table_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The ten-column post table of the landed lines."""
    return parse_extended_posts(post_lines(spark, table_dir), keep=keep)


def stream_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The extracted stream records as a static table."""
    return read_table(spark, table_dir, "stream_posts")


def language_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language lookup as ``(line_no, code, language_name)``."""
    return read_language_map(read_table(spark, table_dir, "language_map"))


def hashtag_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored hashtag table as it stood before the stream."""
    return read_table(spark, table_dir, "hashtag_items")
