"""Reading the stored tables by name from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``table_dir``."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir``."""
    return spark.read.parquet(table_path(table_dir, name))


# A scan of more partitions than this is large enough to leave as it is, however many cores there are.
SMALL_SCAN_PARTITIONS = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cluster's cores).

    A small table stored as one file with one row group is read by a single
    task; per-row work on it (JSON parsing) would then use one core.  Such
    scans are repartitioned round-robin; inputs of over SMALL_SCAN_PARTITIONS
    partitions pass through unchanged, so no large input is shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, SMALL_SCAN_PARTITIONS):
        return df
    return df.repartition(target)
