"""Console reports of live rankings.

On every trigger a report prints a time header, a label and the first rows
of a ranking, the way an operator watching a live stream reads it.  The
printed lines are also kept in a small table (one folder per batch,
replaced on replay) so a report can be read back after the stream stops.
"""

from __future__ import annotations

import time
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from postwave.streaming.runner import latest_run, read_batches, run_checkpointed

REPORT_SCHEMA = StructType([
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


def report_lines(sections: list[tuple[str | None, list[str]]]) -> list[str]:
    """A time header, then every section's label and lines."""
    rule = "-------------------------------------------"
    lines = [rule, f"Time: {int(time.time() * 1000)} ms", rule]
    for label, rows in sections:
        lines += [label] * bool(label) + rows
    return lines


def report_stream(df: DataFrame, checkpoint: str, n: int = 10, label: str | None = None,
                  output_mode: str = "append", order: list[str] | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print, on every trigger, a time header, an optional label and the first ``n`` rows.

    ``df`` is any streaming result (``output_mode="update"`` or
    ``"complete"`` for aggregates); ``order`` sorts the rows shown.  Only
    ``n`` rows reach the driver per trigger.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.orderBy(*order) if order else batch).limit(n).collect()
        print("\n".join(report_lines([(label, [str(tuple(row)) for row in rows])])), flush=True)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(show)
    return run_checkpointed(writer, checkpoint, trigger)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The lines that the latest run printed: ``batch_id, line_no, line``."""
    return read_batches(spark, report_dir, REPORT_SCHEMA, latest_run(spark, report_dir)).select("batch_id", "line_no", "line")
