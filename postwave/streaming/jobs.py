"""Streaming jobs over post streams.

Each job takes a streaming DataFrame of stream posts (see
:func:`postwave.sources.stream.read_post_stream`), an output folder and a
checkpoint folder, runs with the given trigger, and has a reader for its
current result.  The transformations are the batch operators of
:mod:`postwave.operators`; only checkpointing and output handling are added.

Windowed counts keep every window in state, so rows count in their
event-time window however late they arrive, and each trigger emits the
windows it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwave.operators import hashtags as hashtag_ops
from postwave.operators.filters import drop_unnamed_users, filter_language, filter_language_ci
from postwave.operators.languages import join_language_names
from postwave.operators.windows import windowed_counts
from postwave.sources.stream import read_post_stream
from postwave.streaming.runner import read_changelog, run_changelog, run_checkpointed, run_file_sink, stream_run


class WindowCountJob:
    """Counts per (window, keys) of a post stream, kept as a changelog table."""

    def __init__(self, size_s: int, slide_s: int | None = None, keys: list[str] | None = None,
                 time_col: str = "ts", count: str = "count"):
        self.size_s, self.slide_s = size_s, slide_s
        self.keys = keys or []
        self.time_col, self.count = time_col, count

    def aggregate(self, rows: DataFrame) -> DataFrame:
        """The streaming (or batch) aggregate of ``rows``."""
        return windowed_counts(rows, self.time_col, self.size_s, self.slide_s, self.keys, self.count)

    def run(self, rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
            on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        return run_changelog(self.aggregate(rows), out, checkpoint, trigger, on_batch)

    def read(self, spark: SparkSession, out: str, rows_schema, snapshots: str | None = None) -> DataFrame:
        """Current counts, from the changelog at ``out`` (and its snapshots, when given)."""
        schema = self.aggregate(spark.createDataFrame([], rows_schema)).schema
        return read_changelog(spark, out, schema, ["window_start", "window_end", *self.keys], snapshots)


def language_rows(stream: DataFrame, lang_map: DataFrame) -> DataFrame:
    """Stream posts joined to their language names (stream-to-static inner join)."""
    return join_language_names(stream, lang_map)


# ----------------------------------------------------------------- running counts


def running_counts(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Cumulative rows per key since the stream began (state never expires)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def running_user_counts(stream: DataFrame) -> DataFrame:
    """Cumulative posts per exact ``(user_name, language)``; null names are dropped."""
    return running_counts(stream.where(F.col("user_name").isNotNull()), ["user_name", "language"])


def language_user_counts(stream: DataFrame, lang: str) -> DataFrame:
    """Running counts per ``(user_name, language)`` of named users whose language is ``lang`` ignoring case.

    The filters run before the state, so only matching rows are kept.
    """
    return running_counts(drop_unnamed_users(filter_language_ci(stream, lang)), ["user_name", "language"])


def all_language_user_counts(stream: DataFrame) -> DataFrame:
    """Running counts per ``(user_name, language)`` of named users with a language."""
    rows = drop_unnamed_users(stream.where(F.col("language").isNotNull()))
    return running_counts(rows, ["user_name", "language"])


def run_running_counts(counts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep running counts in durable state; emit changed counts after each trigger."""
    return run_changelog(counts, out, checkpoint, trigger, on_batch)


def read_running_counts(spark: SparkSession, out: str, keys: list[str], counts_schema,
                        snapshots: str | None = None) -> DataFrame:
    """Current running counts from their changelog (and its snapshots, when given)."""
    return read_changelog(spark, out, counts_schema, keys, snapshots)


# ----------------------------------------------------------------- exports and landing


def land_posts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every stream record unchanged in a table at ``out``, exactly once."""
    return run_file_sink(stream, out, checkpoint, trigger)


def export_language(stream: DataFrame, lang: str, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Continuously append the records of ``lang`` (exact) to files at ``out``."""
    return run_file_sink(filter_language(stream, lang), out, checkpoint, trigger)


# ----------------------------------------------------------------- hashtag table


def stream_hashtags(stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                    on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Add every batch's hashtags to the durable hashtag table at ``store``.

    Each batch is applied under the identity ``<run>-<batch_id>``, where the
    run is the id that the checkpoint holds: a replayed batch is applied once,
    and a new checkpoint keeps counting on the same table.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            hashtag_ops.upsert_hashtags(batch, store, f"{stream_run(batch)}-{batch_id}")
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply)
    return run_checkpointed(writer, checkpoint, trigger)


def add_landed_hashtags(spark: SparkSession, landing: str, store: str, checkpoint: str) -> dict[str, int]:
    """Add the posts that are new in the folder ``landing`` to the hashtag table, and say what that changed.

    Each run goes on where the last one with the same ``checkpoint`` stopped.
    Returns ``rows_read``, the ``occurrences`` and ``new_keys`` added, and the
    ``table_keys`` and ``table_uses`` of the whole table afterwards.
    """
    def size() -> tuple[int, int]:
        table = hashtag_ops.read_hashtag_counts(spark, store).agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
        return table[0], table[1]

    read: list[int] = []
    keys, uses = size()
    stream_hashtags(read_post_stream(spark, landing), store, checkpoint, on_batch=lambda batch, _: read.append(batch.count()))
    table_keys, table_uses = size()
    return {"rows_read": sum(read), "occurrences": table_uses - uses, "new_keys": table_keys - keys,
            "table_keys": table_keys, "table_uses": table_uses}
