"""Running checkpointed streams and reading their output tables.

Aggregating streams run in ``update`` mode: each trigger emits the keys whose
value changed.  :func:`changelog_sink` writes those rows to
``out/run=R/batch_id=N``, replacing that folder if the batch is replayed after
a failure, so every batch lands exactly once.  :func:`read_changelog` gives the
current table: for every key, its row from the latest batch that touched it.

Restarting a stream with the same checkpoint resumes after the last committed
batch.  A new checkpoint starts over as another run ``R``, the id that Spark
keeps in the checkpoint; readers take the rows of the run that wrote last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Trigger settings: process what has landed and stop, or run at a fixed interval.
AVAILABLE_NOW = {"availableNow": True}


def every(seconds: int) -> dict:
    """A processing-time trigger firing every ``seconds``."""
    return {"processingTime": f"{int(seconds)} seconds"}


def stream_run(batch: DataFrame) -> str:
    """The id in the checkpoint of the stream that ``batch``, given to a ``foreachBatch`` function, comes from."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_folder(batch: DataFrame, batch_id: int, out: str) -> str:
    """The folder below ``out`` for what a ``foreachBatch`` function writes about one batch."""
    return f"{out}/run={stream_run(batch)}/batch_id={batch_id}"


def run_checkpointed(writer, checkpoint: str, trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with its checkpoint and trigger.

    With the default trigger the call processes every file that has landed
    and returns once the stream has stopped.
    """
    trigger = trigger or AVAILABLE_NOW
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {name or query.id} failed: {query.exception()}")
    return query


def changelog_sink(out: str, on_batch: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch's changed rows to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(batch, batch_id, out))
        if on_batch is not None:
            on_batch(batch, batch_id)

    return write


def run_changelog(agg: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  on_batch: Callable[[DataFrame, int], None] | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate into a changelog table at ``out``."""
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_sink(out, on_batch))
    return run_checkpointed(writer, checkpoint, trigger, name)


def _stored(spark: SparkSession, out: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(out)
    except AnalysisException as err:  # an absent folder means no batch has written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def latest_run(spark: SparkSession, out: str) -> str | None:
    """The run whose rows below ``out`` were written last; ``None`` without any."""
    rows = _stored(spark, out, StructType([StructField("run", StringType())]))
    if rows is None:
        return None
    written = rows.select("run", F.col("_metadata.file_modification_time").alias("at"))
    return written.agg(F.max_by("run", "at")).first()[0]


def read_batches(spark: SparkSession, out: str, schema: StructType, run: str | None) -> DataFrame:
    """The rows that the batches of ``run`` wrote below ``out``, with their ``batch_id``."""
    batch_id = StructField("batch_id", LongType())
    rows = _stored(spark, out, StructType([*schema.fields, StructField("run", StringType()), batch_id]))
    if rows is None:
        return spark.createDataFrame([], StructType([*schema.fields, batch_id]))
    return rows.where(F.col("run") == F.lit(run)).drop("run")


def read_batch(spark: SparkSession, out: str, schema: StructType, run: str, batch_id: int) -> DataFrame:
    """The rows of one batch, read from its own folder; none before the first batch."""
    rows = _stored(spark, f"{out}/run={run}/batch_id={batch_id}", schema) if batch_id >= 0 else None
    return spark.createDataFrame([], schema) if rows is None else rows


def read_latest_batch(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows of the last batch of the run that wrote last, for outputs that every batch writes as a whole."""
    run = latest_run(spark, out)
    last = read_batches(spark, out, StructType([]), run).agg(F.max("batch_id")).first()[0]
    return read_batch(spark, out, schema, run, -1 if last is None else last)


def _latest_per_key(rows: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def read_changelog(spark: SparkSession, out: str, schema: StructType, keys: list[str],
                   snapshots: str | None = None) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch.

    ``schema`` is the aggregate's schema; an empty changelog gives no rows.
    With ``snapshots`` (written by :func:`snapshot_changelog`), the latest
    snapshot is combined with the batches after it only, so batch folders
    older than the snapshot are not read.
    """
    run = latest_run(spark, out)
    rows, _ = _since_snapshot(spark, out, schema, snapshots, run)
    return _latest_per_key(rows, schema, keys)


def _since_snapshot(spark: SparkSession, out: str, schema: StructType, snapshots: str | None,
                    run: str | None) -> tuple[DataFrame, int | None]:
    """The latest snapshot of ``run`` with the batches after it, and the batch it covers, if there is one."""
    rows = read_batches(spark, out, schema, run)
    if snapshots is None:
        return rows, None
    snapshot = read_batches(spark, snapshots, schema, run)
    upto = snapshot.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return rows, None
    return snapshot.where(F.col("batch_id") == upto).unionByName(rows.where(F.col("batch_id") > upto)), upto


def snapshot_changelog(spark: SparkSession, out: str, schema: StructType, keys: list[str],
                       snapshots: str) -> int | None:
    """Write the current table of a changelog as a snapshot under ``snapshots``.

    The snapshot is stored under the latest batch it covers; later reads with
    ``snapshots`` start from it.  Returns that batch, or ``None`` for an empty
    changelog.  It may run while the stream does: batches that land meanwhile
    are neither read nor covered.  It deletes nothing.
    """
    run = latest_run(spark, out)
    rows, covered = _since_snapshot(spark, out, schema, snapshots, run)
    # The files were listed when ``rows`` was made, so this is the latest batch of what is written below.
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is not None and upto != covered:
        _latest_per_key(rows, schema, keys).write.mode("overwrite").parquet(f"{snapshots}/run={run}/batch_id={upto}")
    return upto


def run_file_sink(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to files at ``out`` exactly once.

    The file sink records committed files in ``out/_spark_metadata``; batch
    readers of ``out`` see only committed files, also while the stream runs.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", out)
    return run_checkpointed(writer, checkpoint, trigger, name)
