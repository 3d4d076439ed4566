"""Partitioned and evolving Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, by: tuple[str, ...] = (), mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Write ``df`` under ``path``, partitioned by the ``by`` columns (``col=value`` folders).

    ``mode="overwrite"`` lets a rerun replace the earlier output; with ``dynamic=True`` only the
    partitions present in ``df`` are replaced, which makes a replayed batch idempotent.
    """
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_slice(df: DataFrame, root: str, key: str, value: int | str, mode: str = "overwrite"
                ) -> None:
    """Write one slice of an evolving table under ``root/key=value``; slices may differ in
    columns."""
    df.write.mode(mode).parquet(f"{root.rstrip('/')}/{key}={value}")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read every slice under ``path`` with the file schemas merged: columns missing from a slice
    read as null, and ``key=value`` folder names become columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of the table at ``path``, or an empty table if nothing was written there
    yet. Other errors, such as a store that can't be reached, are raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # known to be empty when a query is planned
