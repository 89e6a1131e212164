"""Writing exports, rankings and published results as files.

Paths are Hadoop file-system URIs, so the same calls write to a local
folder, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.format import format_result, posts_to_json
from postwave.schemas import EXPORT


def to_json_lines(posts: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Posts as a ``value`` column of six-field camelCase JSON objects.

    ``carry`` maps extra output column names to post columns kept beside
    ``value`` (for example a partition column).
    """
    extra = [F.col(src).alias(name) for name, src in (carry or {}).items()]
    return posts.select(posts_to_json().alias("value"), *extra)


def write_posts(posts: DataFrame, out: str) -> None:
    """Write posts as JSON lines into a new folder; fail if ``out`` exists."""
    to_json_lines(posts).write.mode("errorifexists").text(out)


def append_posts(posts: DataFrame, out: str) -> None:
    """Append posts as JSON lines to ``out``, creating it when absent.

    A rerun appends again, so the folder then holds the rows twice.
    """
    to_json_lines(posts).write.mode("append").text(out)


def read_exported_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-line exports back with the export schema (ids stay exact)."""
    return spark.read.schema(EXPORT).json(path)


def write_ranking(ranked: DataFrame, out: str, style: str, order: str = "rank") -> None:
    """Save a small ranked result as one text file, one formatted line per row, in rank order.

    The result is a top-k table, so gathering it into one writer task is
    bounded by ``k``.
    """
    (
        ranked.coalesce(1).sortWithinPartitions(order)
        .select(format_result(style).alias("value"))
        .write.mode("errorifexists").text(out)
    )


def publish(result: DataFrame, target: str, fmt: str = "text") -> None:
    """Put a finished result at ``target``, replacing whatever was there.

    ``target`` is any Hadoop file-system URI (``s3a://bucket/prefix/name``,
    ``hdfs://...``, ``file:/...``); the write runs on the executors.
    """
    result.write.mode("overwrite").format(fmt).save(target)


def publish_folder(spark: SparkSession, source: str, target: str, fmt: str = "text") -> None:
    """Copy a finished result folder to ``target`` through Spark, replacing ``target``."""
    publish(spark.read.format(fmt).load(source), target, fmt)


__all__ = [
    "append_posts", "publish", "publish_folder", "read_exported_posts", "to_json_lines",
    "write_posts", "write_ranking",
]
