"""Spark session defaults and the shared work folder.

Jobs that persist state (ingestion targets, streaming checkpoints and sinks,
lineage cuts) write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting names shared storage; it is only filled in here when a
session has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "capscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators rely on.

    Timestamps are zoneless, so the session zone is pinned to UTC: truncation
    functions return zoned values and must not shift them.  AQE is on so that
    shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted job state.

    Reads ``spark.checkpoint.dir``.  When a local-mode session has none, a
    fresh folder becomes the context's checkpoint folder, so that later calls
    and ``DataFrame.checkpoint`` agree on it.  A cluster session without
    the setting is an error: a folder on the driver's disk is not visible
    to executors and would not survive the loss of a node.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="capscope-"))
    return context.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it re-read from there.

    This cuts the lineage: what follows neither repeats the work nor depends
    on the executors that did it.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
