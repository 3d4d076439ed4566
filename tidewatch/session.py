"""Session construction and the shared work folder.

Jobs that persist intermediate tables, quarantine rows or stream checkpoints write below the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a
local master may fall back to a fresh temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``shuffle_partitions`` should be sized so that one shuffle partition stays well under executor
    memory at the target scale (AQE coalesces small ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is local, a fresh temporary
    folder is created and recorded in the session; on any other master an unset value is an error,
    because executors would not share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{root}/rdd")
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tidewatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, unique per call, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Used where one intermediate result feeds several consumers (for instance a table and a
    scalar subquery over it): it is computed once, later stages read only the columns they
    need, and a lost executor costs a re-read instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/stage"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged_table(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``stage_table`` for the length of a ``with`` block, such as one batch of a lasting stream."""
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/stage"
    df.write.option("compression", "zstd").parquet(path)
    yield spark.read.parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
