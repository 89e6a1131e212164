"""Landed text files as one row per line, with file and line position.

``spark.read.text`` splits large files into blocks read by different tasks.
A first pass counts the lines of every block; a line's position is then its
place in its block after the lines of the earlier blocks of its file.  Only
the table of blocks is joined and sorted, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.session import checkpointed

# Blocks (a file name and three numbers each) that are broadcast; more are joined by a shuffle.
MAX_BROADCAST_BLOCKS = 500_000
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
LONG_AGO = "36500d"
LINE_WITH_BLOCK = ["_metadata.file_path AS file_path", "_metadata.file_block_start AS block_start", "value AS line"]


def read_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """One row per line of the text files at ``paths`` (a file, folder or list).

    Columns: ``file_name`` (path relative to ``root`` when given, else the full
    path), ``line_no`` (1-based position in its file) and ``line`` (the exact
    content without its newline).  Lines end at ``\\n`` only, so carriage
    returns stay inside lines; blank lines are rows.  Files must not change
    while they are read: a block whose lines no longer fit the first pass
    fails the query.
    """
    if not isinstance(paths, str):
        paths = list(dict.fromkeys(paths))
    return number_lines(spark.read.options(**TEXT_OPTIONS).text(paths).selectExpr(*LINE_WITH_BLOCK), root)


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files that land in ``folder``, for :func:`number_lines` to number in every batch.

    A file counts as new however old it is when it lands.
    """
    reader = spark.readStream.options(**TEXT_OPTIONS).option("maxFileAge", LONG_AGO)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).selectExpr(*LINE_WITH_BLOCK)


def number_lines(read: DataFrame, root: str | None = None) -> DataFrame:
    """Turn lines with their file and block, as Spark reads them, into the columns of :func:`read_lines`."""
    raw = read.withColumn("read_order", F.monotonically_increasing_id())
    blocks = checkpointed(_blocks(raw))
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    place = F.col("read_order") - F.col("first") + 1
    unclear = F.raise_error(F.concat(F.lit("file changed or was split anew while it was read: "), "file_path"))
    return raw.join(blocks, ["file_path", "block_start"], "left").select(
        _file_name(F.col("file_path"), root).alias("file_name"),
        F.when(place.between(1, F.col("lines")), F.col("before") + place).otherwise(unclear.cast("bigint")).alias("line_no"),
        "line",
    )


def _blocks(raw: DataFrame) -> DataFrame:
    """Per block: the read order of its ``first`` line, its ``lines`` and those ``before`` it in its file."""
    sizes = raw.groupBy("file_path", "block_start").agg(
        F.min("read_order").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))


def _file_name(path: Column, root: str | None) -> Column:
    """The plain name behind a file's URI, without the landing root."""
    name = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    if root is None:
        return name
    root_path = root.rstrip("/").removeprefix("file:")
    # names come back with their scheme (file:/..., s3a://bucket/...); keep what follows the root
    return F.regexp_extract(name, "^.*?" + _quote(root_path) + "/(.*)$", 1)


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"
