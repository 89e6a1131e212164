"""Frequent items in bounded memory (Misra-Gries summaries).

A summary keeps at most ``m`` counters.  Adding exact counts of a chunk and
then, when more than ``m`` keys remain, subtracting the ``(m+1)``-th largest
counter from every counter (dropping those that reach zero) is the merge of
mergeable summaries (Agarwal et al., "Mergeable Summaries", PODS 2012).  For
any set of summaries over disjoint parts of the data, with ``N`` rows in all
and ``n_hat`` the sum of all counters, every key satisfies::

    0 <= true(key) - sum of its counters <= (N - n_hat) / (m + 1)

so ``estimate = counters + floor((N - n_hat) / (m + 1))`` never undercounts
and overcounts by at most ``N / (m + 1) <= eps * N`` when ``m + 1 >= 1/eps``.
Ranking by estimate then returns every key whose true count exceeds the
k-th true count by more than ``eps * N`` and none that falls short of it by
more than ``eps * N``.

Batch input is summarized per Spark partition (``mapInPandas``); streaming
input per salted bucket with ``applyInPandasWithState``, so a hot key is
spread over all buckets and the state holds at most ``buckets * m`` counters
whatever the number of keys.  The summaries are merged with a grouped sum.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from postwave.operators.ranking import top_k

KIND_COUNTER = "counter"
KIND_TOTAL = "total"

# The per-task functions below are shipped by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counters_for(eps: float, k: int = 1) -> int:
    """Counters per summary for a relative error of ``eps`` (``m + 1 >= 1/eps``), at least ``k``."""
    return max(k, math.ceil(1.0 / eps) - 1)


def merge_counts(summary: pd.Series, counts: pd.Series, m: int) -> pd.Series:
    """Add exact ``counts`` to a ``summary`` and shrink it back to ``m`` counters.

    The ``m`` largest keys stay, each lowered by the ``(m+1)``-th largest
    value (never below zero).  Keys left at zero are kept: they add nothing
    to the counters, so the error bound is unchanged, and a summary always
    names ``min(m, keys seen)`` keys, so a top-k can always list ``k`` keys.
    """
    merged = counts if summary.empty else summary.add(counts, fill_value=0)
    merged = merged.astype("int64")
    if len(merged) > m:
        largest = merged.nlargest(m + 1)
        threshold = largest.iloc[-1]
        merged = (largest.iloc[:m] - threshold).clip(lower=0)
    return merged


def _chunk_counts(pdf: pd.DataFrame, keys: list[str]) -> pd.Series:
    return pdf.groupby(keys, sort=False, dropna=False).size().astype("int64")


def _summary_frame(summary: pd.Series, keys: list[str]) -> pd.DataFrame:
    frame = summary.rename("count").reset_index()
    frame.columns = [*keys, "count"]
    return frame


def _summary_schema(df: DataFrame, keys: list[str]) -> StructType:
    fields = [StructField(k, df.schema[k].dataType, True) for k in keys]
    return StructType(fields + [StructField("count", LongType()), StructField("kind", StringType())])


def summarize_partitions(rows: DataFrame, keys: list[str], eps: float, k: int = 1) -> DataFrame:
    """One Misra-Gries summary per partition of ``rows``, plus each partition's row total.

    Output rows are ``(*keys, count, kind)``: ``kind = 'counter'`` for a
    counter and ``'total'`` (keys null) for the number of rows summarized.
    Memory per task is ``m`` counters plus one Arrow batch.
    """
    m = counters_for(eps, k)
    schema = _summary_schema(rows, keys)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += len(pdf)
            summary = merge_counts(summary, _chunk_counts(pdf, keys), m)
        frame = _summary_frame(summary, keys) if not summary.empty else pd.DataFrame(columns=[*keys, "count"])
        frame["kind"] = KIND_COUNTER
        totals = pd.DataFrame({**{k: [None] for k in keys}, "count": [total], "kind": [KIND_TOTAL]})
        yield pd.concat([frame, totals], ignore_index=True)

    return rows.select(*keys).mapInPandas(summarize, schema)


def estimate_top_k(summaries: DataFrame, keys: list[str], k: int, eps: float) -> DataFrame:
    """Merge summaries and rank the ``k`` keys with the highest estimate.

    ``summaries`` has ``(*keys, count, kind)`` rows from any number of
    disjoint summaries.  The totals are reduced to one row first; the
    estimate adds ``floor((N - n_hat) / (m + 1))`` to each key's counters.
    """
    m = counters_for(eps, k)
    summaries = summaries.persist()
    try:
        totals = summaries.agg(
            F.sum(F.when(F.col("kind") == KIND_TOTAL, F.col("count")).otherwise(0)).alias("n"),
            F.sum(F.when(F.col("kind") == KIND_COUNTER, F.col("count")).otherwise(0)).alias("n_hat"),
        ).first()
        n, n_hat = int(totals["n"] or 0), int(totals["n_hat"] or 0)
        slack = (n - n_hat) // (m + 1)
        merged = (
            summaries.where(F.col("kind") == KIND_COUNTER)
            .groupBy(*keys).agg(F.sum("count").alias("counters"))
            .select(*keys, (F.col("counters") + F.lit(slack)).cast("bigint").alias("estimate"))
        )
        ranked = top_k(merged, keys, k, count="estimate").select("rank", *keys, "estimate")
        return _materialize(ranked)
    finally:
        summaries.unpersist()


def _materialize(ranked: DataFrame) -> DataFrame:
    """Compute a top-k result (at most k rows) while its input is cached, as a new DataFrame."""
    rows = ranked.collect()
    return ranked.sparkSession.createDataFrame(rows, ranked.schema)


def approx_top_k(rows: DataFrame, keys: list[str], k: int, eps: float) -> DataFrame:
    """The ``k`` most frequent keys of ``rows`` within ``eps * N``, ranked by estimate."""
    return estimate_top_k(summarize_partitions(rows, keys, eps, k), keys, k, eps)


# ----------------------------------------------------------------- streaming state


def _state_schema(key_types: list) -> StructType:
    fields = [StructField(f"k{i}", ArrayType(t, True)) for i, t in enumerate(key_types)]
    return StructType(fields + [StructField("counts", ArrayType(LongType())), StructField("rows", LongType())])


def bucket_column(salt: str, buckets: int):
    """Bucket of a row from a per-row salt (not the key), so hot keys spread evenly."""
    return F.pmod(F.xxhash64(F.col(salt)), F.lit(int(buckets))).cast("int")


def streaming_summaries(stream: DataFrame, keys: list[str], eps: float, salt: str,
                        buckets: int = 64, k: int = 1) -> DataFrame:
    """Per-bucket Misra-Gries summaries of a stream, kept in checkpointed state.

    Emits, for every bucket touched by a trigger, its whole current summary:
    ``(bucket, *keys, count, rows)`` where ``rows`` is the number of stream
    rows the bucket has seen.  A bucket with no counters emits one row with
    null keys so its row total is still reported.
    """
    m = counters_for(eps, k)
    key_types = [stream.schema[k].dataType for k in keys]
    state_schema = _state_schema(key_types)
    out_schema = StructType(
        [StructField("bucket", IntegerType())]
        + [StructField(k, t, True) for k, t in zip(keys, key_types)]
        + [StructField("count", LongType()), StructField("rows", LongType())]
    )

    def update(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (bucket,) = key
        if state.exists:
            *stored_keys, counts, seen = state.get
            index = (pd.MultiIndex.from_arrays(list(stored_keys), names=keys) if len(keys) > 1
                     else pd.Index(stored_keys[0], name=keys[0]))
            summary = pd.Series(list(counts), index=index, dtype="int64")
        else:
            summary, seen = pd.Series(dtype="int64"), 0
        for pdf in pdfs:
            if pdf.empty:
                continue
            seen += len(pdf)
            summary = merge_counts(summary, _chunk_counts(pdf, keys), m)
        frame = _summary_frame(summary, keys) if not summary.empty else pd.DataFrame(columns=[*keys, "count"])
        state.update(tuple([frame[k].tolist() for k in keys] + [frame["count"].astype("int64").tolist(), int(seen)]))
        if frame.empty:
            frame = pd.DataFrame({**{k: [None] for k in keys}, "count": [0]})
        frame.insert(0, "bucket", int(bucket))
        frame["rows"] = int(seen)
        yield frame

    salted = stream.select(bucket_column(salt, buckets).alias("bucket"), *keys)
    return salted.groupBy("bucket").applyInPandasWithState(
        update, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def bucket_summaries_to_rows(current: DataFrame, keys: list[str]) -> DataFrame:
    """Turn the current per-bucket summaries into ``(*keys, count, kind)`` summary rows."""
    named = F.lit(True)
    for key in keys:
        named = named & F.col(key).isNotNull()
    counters = current.where(named).select(*keys, "count", F.lit(KIND_COUNTER).alias("kind"))
    totals = (
        current.groupBy("bucket").agg(F.max("rows").alias("count"))
        .select(*[F.lit(None).cast(current.schema[k].dataType).alias(k) for k in keys],
                "count", F.lit(KIND_TOTAL).alias("kind"))
    )
    return counters.unionByName(totals)
