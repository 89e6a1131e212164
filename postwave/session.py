"""Session construction and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or exports need a
folder that every executor can reach.  On a cluster that is the folder named
by ``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.postwave.outputDir"

# Settings every job relies on: UTC timestamps (window boundaries are defined in
# UTC), adaptive execution for runtime re-planning and skewed-join splitting,
# and streaming state kept in RocksDB off the JVM heap with incremental
# (changelog) checkpoints, since running counts never expire.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "postwave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def working_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set, a local-mode session (one machine, so its own
    folders are shared by every task) gets a fresh folder of its own; on a
    cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postwave-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the working folder for one run of ``job``."""
    return f"{working_dir(spark)}/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` puts its results and, for a stream, its checkpoint.

    A folder of its own below the one named by ``spark.postwave.outputDir``, so
    that a stream resumes where its last run stopped; a fresh one without it.
    """
    named = spark.conf.get(OUTPUT_DIR_KEY, None)
    return f"{named.rstrip('/')}/{job}" if named else new_run_dir(spark, job)


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediates that several branches of one plan read:
    they are computed once, and a lost executor re-reads the files instead
    of recomputing the chain.
    """
    spark = df.sparkSession
    base = working_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return df.checkpoint(eager=True)
