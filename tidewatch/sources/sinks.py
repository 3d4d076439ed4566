"""Sinks: quarantine tables, per-partition writers and batch-idempotent append.

Streaming outputs are written from ``foreachBatch`` under a ``batch_id=N`` partition with dynamic
partition overwrite, so a micro-batch replayed after a failure replaces its own earlier attempt and
never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason) to the quarantine table at ``path``."""
    rejects.write.mode("append").parquet(path)


def write_partitions(df: DataFrame, writer) -> None:
    """Hand each partition of ``df`` to ``writer`` on the executors (``foreachPartition``).

    ``writer`` has ``open(partition_id)`` returning an object with ``write(row)`` and ``close()``.
    Output counts only once it is closed, which happens after its last row; a task that fails before
    opens it again when retried.
    """
    def run(rows: Iterable[Row]) -> None:
        ctx = TaskContext.get()
        out = writer.open(ctx.partitionId() if ctx else 0)
        for row in rows:
            out.write(row)
        out.close()

    df.foreachPartition(run)


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Append one micro-batch under ``batch_id=N``; a replay of the batch replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by, "batch_id").parquet(path))
