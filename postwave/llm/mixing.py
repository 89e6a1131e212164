"""Mixing documents of several sources so that each has its wanted share of the words.

A document's id is hashed to a place from 0 to 2^60.  A source whose target is
a whole number of times its size is taken so often; of the rest, the documents
with the lowest places are taken once more, up to a threshold.  The threshold
comes from a histogram of words by place: the bucket in which the budget runs
out is divided again, until a single place is left.  No document is sorted or
moved, and a larger target only adds documents to those of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.llm.text import stored
from postwave.sources.tables import read_table

PLACE_BITS = 60
# Every histogram divides a bucket into two to the power of so many.
BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def place_of(key: Column, seed: int = 0) -> Column:
    """Where ``key`` stands in the order in which documents are taken; another ``seed`` gives another order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - PLACE_BITS)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``id``, ``source``, ``size`` (words; 0 for a null text) and ``place`` of every document, stored."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                              place_of(F.col(id_col), seed).alias("place")), "measured")


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its part, by ``weight``, of ``share`` times all words.

    None gets more than ``most`` times its ``size``; what it would get beyond
    that goes to the others by weight.  ``sources`` has a row per source, which
    one task sorts by the level at which each is used up.
    """
    limit = F.col("size") * F.lit(float(most))
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    used_up = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("size").over(everything) * F.lit(float(share)) - used_up) / sharing
    # The level rises with each source that is used up below it and falls after that.
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight"))).drop("_level"))


def plan_mix(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """How to take each source's documents: ``source``, ``source_size``, ``target``, ``whole`` and ``threshold``.

    ``documents`` comes from :func:`measured`, ``weights`` holds ``source`` and
    a positive ``weight``; a source without one isn't taken.  Every document is
    taken ``whole`` times, and once more if its place is below ``threshold``.
    A source misses its target by at most half of one document, or of all
    documents that share an id.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("size")).alias("s")
    sources = stored(share_out(sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select(
        "s.source", "s.size", F.col("w.weight").cast("double").alias("weight")), share, most), "targets")
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    plan = sources.select("source", F.col("size").alias("source_size"), "target", whole.alias("whole"))
    budgets = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))

    rows = documents.where("size > 0").select("source", "size", "place")
    for shift in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        rows, budgets = _boundary(rows, budgets, shift)
        if budgets.where("first < last").isEmpty():
            break
    ends = budgets.select(F.col("source").alias("_source"), (
        F.col("first") + F.when(2 * F.col("rest") >= F.col("words"), 1).otherwise(0)).alias("threshold"))
    return stored(plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mix")


def _boundary(rows: DataFrame, budgets: DataFrame, shift: int) -> tuple[DataFrame, DataFrame]:
    """The rows of the bucket in which each source's budget runs out, and what is left of the budget there."""
    bucket = F.shiftright("place", shift)
    histogram = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    before = histogram.withColumn("before", upto - F.col("words")).withColumnRenamed("source", "_source")
    found = before.join(budgets.select("source", "rest"), F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
    found = stored(found.select("_source", "bucket", (F.col("rest") - F.col("before")).alias("rest")), "boundary")
    inside = stored(rows.join(found, F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("bucket"))).select(
        "source", "size", "place", "rest"), "boundary_rows")
    left = inside.groupBy("source").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                        F.sum("size").alias("words"), F.max("rest").alias("rest"))
    return inside.drop("rest"), left


def with_copies(rows: DataFrame, plan: DataFrame, source_col: str = "source", place: Column | None = None) -> DataFrame:
    """``rows`` with ``copies``, how often the mix takes each, and the source's ``source_size`` and ``target``.

    ``place`` is :func:`place_of` the rows' ids, by default their column of
    that name.  Rows of a source without a weight have nulls there and 0 copies.
    """
    place = F.col("place") if place is None else place
    by_source = plan.withColumnRenamed("source", "_source")
    copies = F.coalesce(F.col("whole") + F.when(place < F.col("threshold"), 1).otherwise(0), F.lit(0))
    return rows.join(by_source, rows[source_col].eqNullSafe(F.col("_source")), "left").select(
        *[rows[c] for c in rows.columns], copies.alias("copies"), "source_size", "target")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their own columns.

    Rows with equal ids are taken alike; a null id counts as one id, and
    documents without words come as often as their neighbours.
    """
    plan = plan_mix(measured(docs, id_col, text_col, source_col, seed), weights, share, most)
    names = [f"c{i}" for i in range(len(docs.columns))]
    counted = with_copies(docs.toDF(*names), plan, names[docs.columns.index(source_col)],
                          place_of(F.col(names[docs.columns.index(id_col)]), seed))
    repeated = counted.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*names).toDF(*docs.columns)


def cycled_weights(documents: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, by code point and null last, the ``weights`` in turn."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return documents.select("source").distinct().select("source", F.element_at(values, number % len(weights) + 1).alias("weight"))


def mixed_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """What a mix of half as many words again takes of every document; sources weigh 5, 2 and 1 in turn."""
    documents = measured(read_table(spark, table_dir, "documents"))
    plan = plan_mix(documents, cycled_weights(documents, [5, 2, 1]), share=1.5, most=2)
    return with_copies(documents, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
