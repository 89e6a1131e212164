"""The tab-separated language lookup: code to language name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.sources.lines import read_lines


def read_language_map_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lookup file as ``(line_no, line)`` rows, from a text file or folder."""
    return read_lines(spark, path).select("line_no", "line")


def read_language_map(lines: DataFrame) -> DataFrame:
    """Split lookup lines into ``(line_no, code, language_name)``.

    Each line is split on tabs, ignoring trailing empty fields.  Field 2 is
    the code and field 3 the name, exact; further fields are ignored.  A line
    with fewer than three fields fails the job with a message naming it.
    Repeated lines stay repeated.
    """
    fields = F.split(F.regexp_replace(F.col("line"), "\t+\\z", ""), "\t", -1)
    complete = F.when(F.size(fields) >= 3, F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("language map line "), F.col("line_no").cast("string"),
            F.lit(" has fewer than three tab-separated fields: "), F.col("line"),
        )).cast("boolean")
    )
    # A filter is evaluated even if the columns aren't read.
    return (
        lines.where(complete).select("line_no", fields.alias("fields"))
        .select(
            "line_no",
            F.col("fields")[1].alias("code"),
            F.col("fields")[2].alias("language_name"),
        )
    )

