"""Live top-k boards over running counts, updated incrementally per trigger.

Running counts only grow, so after a trigger the best ``k`` keys of a group
are among the previous board's keys and the keys whose count changed in
that trigger: a key in neither kept its count and was already outranked.
Each trigger therefore reads the board of the trigger before it and the
changed rows, never the whole state or older boards.  With groups (for
example one board per window), a board holds the best ``k`` keys of each.
Boards are written to a folder per batch (replaced if the batch is
replayed), and a replayed batch starts from the board written before it,
so every board is computed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from postwave.operators.ranking import top_k, top_k_per_group
from postwave.streaming.runner import batch_folder, read_batch, read_latest_batch, stream_run


def _board_schema(counts_schema: StructType, keys: list[str], group: list[str], count: str) -> StructType:
    names = [*group, *keys]
    fields = [counts_schema[n] for n in names if n in counts_schema.fieldNames()]
    return StructType(
        [StructField(f.name, f.dataType, True) for f in fields]
        + [StructField(count, LongType()), StructField("rank", IntegerType())]
    )


class Leaderboard:
    """The top-``k`` board of running counts, kept per trigger under ``board_dir``.

    ``counts_schema`` is the schema of the changed-count rows a running-count
    stream emits; ``derive`` adds the ``group`` columns (for example a
    lower-cased language) to them.
    """

    def __init__(self, spark: SparkSession, board_dir: str, counts_schema: StructType, keys: list[str], k: int,
                 group: list[str] | None = None, count: str = "count",
                 derive: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.board_dir, self.keys, self.k, self.count = spark, board_dir, keys, k, count
        self.group = group or []
        self.derive = derive or (lambda df: df)
        derived = self.derive(spark.createDataFrame([], counts_schema)).schema
        self.schema = _board_schema(derived, keys, self.group, count)
        self.columns = [*self.group, *keys, count]

    def updater(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` hook that writes the board after each trigger."""

        def update(changed: DataFrame, batch_id: int) -> None:
            previous = read_batch(self.spark, self.board_dir, self.schema, stream_run(changed), batch_id - 1)
            merged = previous.select(*self.columns).unionByName(self.derive(changed).select(*self.columns))
            best = merged.groupBy(*self.group, *self.keys).agg(F.max(self.count).alias(self.count))
            if self.group:
                board = top_k_per_group(best, self.group, self.keys, self.k, count=self.count)
            else:
                board = top_k(best, self.keys, self.k, count=self.count)
            # a board holds at most k rows per group, so one file per batch
            (board.select(*self.columns, "rank").coalesce(1)
             .write.mode("overwrite").parquet(batch_folder(changed, batch_id, self.board_dir)))

        return update

    def current(self) -> DataFrame:
        """The current boards: ``group`` columns, keys, count and rank."""
        return read_latest_batch(self.spark, self.board_dir, self.schema).select(*self.columns, "rank")
