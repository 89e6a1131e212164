"""Streaming sources: landed post records read incrementally."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from postwave.schemas import STREAM_POST


def _strip_scheme(path: str) -> str:
    """The path part of a URI (``file:///a/b`` and ``/a/b`` both give ``/a/b``)."""
    parsed = urlparse(path)
    return parsed.path if parsed.scheme in ("", "file") else path


def _single_file(spark: SparkSession, path: str, fmt: str) -> bool:
    """True when ``path`` names one data file rather than a folder of files."""
    files = spark.read.schema(STREAM_POST).format(fmt).load(path).inputFiles()
    target = _strip_scheme(path).rstrip("/")
    return len(files) == 1 and _strip_scheme(files[0]).rstrip("/") == target


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """An unbounded DataFrame of stream posts landed as files under ``path``.

    ``path`` is a folder that collectors keep adding files to; files are
    picked up in arrival (modification-time) order, at most
    ``max_files_per_trigger`` per trigger when given.  A single file is
    watched through its folder with a name filter.  The schema is fixed, so
    nothing is inferred from the data.
    """
    reader = spark.readStream.schema(STREAM_POST).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _single_file(spark, path, fmt):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
