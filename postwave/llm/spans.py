"""Matches of a pattern in a text with their positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwave.llm.text import let

# Matches are placed in blocks of this size, as appending to one long array would copy it for every match.
BLOCK = 256


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match of ``pattern``, leftmost first and not overlapping.

    An array of ``start`` and ``end`` (code points from 0, end exclusive) and
    ``value`` (the text of ``group``).  The pattern must not match an empty
    string.  A null text has no matches.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(gaps: Column) -> Column:
        matches = F.arrays_zip(
            F.transform(gaps, lambda g: F.length(g)).alias("gap"),
            F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m)).alias("size"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
        def one(s: Column, m: Column) -> Column:
            return F.struct(
                (s["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
                F.when(m["size"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(F.struct(
                    (s["at"] + m["gap"]).alias("start"), (s["at"] + m["gap"] + m["size"]).alias("end"),
                    m["value"].alias("value"))))).alias("spans"))

        def in_blocks(every: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("blocks"))
            return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(every), F.lit(BLOCK)), start, lambda s, first: let(
                F.aggregate(F.slice(every, first, BLOCK), F.struct(s["at"].alias("at"), empty.alias("spans")), one),
                lambda block: F.struct(block["at"].alias("at"), F.concat(s["blocks"], F.array(block["spans"])).alias("blocks"))))["blocks"])

        return let(matches, in_blocks)

    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), placed)).otherwise(empty)


def replace_matches(text: Column, pattern: str, replacement) -> Column:
    """``text`` with every match ``m`` of ``pattern`` replaced by ``replacement(m)``, a column expression."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(gaps, matches, lambda g, m: F.concat(g, F.coalesce(replacement(m), F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)
