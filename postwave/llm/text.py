"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else kept, in any locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The non-empty pieces of ``text`` between ``separators``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators, -1), "")


def without_chars(text: Column, chars: str) -> Column:
    """``text`` without any of the characters in ``chars``."""
    return F.translate(text, chars, "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost, and values such as generated row numbers stay fixed.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
