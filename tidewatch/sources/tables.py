"""Named Parquet tables in a folder, read as batches or replayed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for the files of a table, which may be one file or a folder."""
    return f"{table_path(tables_dir, name)}*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's files replayed as a file stream with a declared schema.

    The path is a pattern, so a table may be one file or a folder, and new files named like the
    table join the stream as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_files(tables_dir, name))
