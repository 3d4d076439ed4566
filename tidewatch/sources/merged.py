"""Tables that a stream adds to, batch by batch, and that stay small.

Each batch writes partial results, such as its own counts, under its number, so a batch that runs again
replaces what it wrote. Partial results are merged when the table is read, and every few batches for good:
readers then need the latest merged part and the batches after it, and older files are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.parquet import read_if_written


class MergedTable:
    """Partial results of batches under ``path``.

    ``merge`` makes one row per key of rows of ``schema``, and gives the same in whatever order and
    groups rows are merged. One stream writes at a time.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 8):
        self.path, self.schema, self.merge, self.every = path, schema, merge, every
        self._written: list[tuple[int, int]] = []

    def _rows(self, spark: SparkSession, before: int | None) -> DataFrame:
        """The latest merged part and all later batches; of those before batch ``before`` if it is given."""
        rows = read_if_written(spark, self.path, f"{self.schema}, batch_id long, merged int")
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        # Partition columns only, so no data is read for it.
        last = rows.where("merged = 1").agg(F.max("batch_id")).first()[0]
        if last is None:
            return rows.where("merged = 0")
        return rows.where(((F.col("merged") == 1) & (F.col("batch_id") == last)) | (F.col("batch_id") > last))

    def parts(self, spark: SparkSession) -> DataFrame:
        """All results that ``read`` merges, as they are: for uses to which repeated keys don't matter."""
        return self._rows(spark, None).drop("batch_id", "merged")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The merged results of all batches, or of those before batch ``before``."""
        return self.merge(self._rows(spark, before).drop("batch_id", "merged"))

    def _write(self, rows: DataFrame, batch_id: int, merged: int) -> None:
        (rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "merged": F.lit(merged)}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "merged").parquet(self.path))
        self._written.append((batch_id, merged))

    def last_batch(self, spark: SparkSession) -> int | None:
        """The number of the last batch that added something."""
        return read_if_written(spark, self.path, "batch_id long").agg(F.max("batch_id")).first()[0]

    def add(self, rows: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Keep the results of a batch; those of an earlier attempt are replaced.

        Where ``keep`` doesn't hold, results are no longer needed, and go when they would be merged.
        """
        spark = rows.sparkSession
        self._write(rows, batch_id, 0)
        if (batch_id + 1) % self.every == 0:
            merged = self.read(spark, batch_id + 1)
            self._write(merged if keep is None else merged.where(keep), batch_id, 1)
            self._remove_before(spark, batch_id + 1 - self.every)

    def _remove_before(self, spark: SparkSession, batch_id: int) -> None:
        """Remove what this object wrote for earlier batches than ``batch_id``, which a merged part holds.

        The part before the latest stays, as the current batch may have to run again from it.
        """
        last = batch_id - 1
        old = [x for x in self._written if x[0] < last or x == (last, 0)]
        for batch, merged in old:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={batch}/merged={merged}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = [x for x in self._written if x not in old]
