"""Running streams to the end of their input, in folders that outlive a call."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.session import checkpoint_root
from tidewatch.sources.parquet import read_if_written


def _trigger(writer, trigger: str | None):
    """Without ``trigger`` a stream reads what is there and ends; with one it runs on that cadence."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def read_new_files(spark: SparkSession, job: str, path: str, start: Callable[[str], StreamingQuery],
                   live: bool = False) -> str:
    """Bring the results of ``job`` up to date with the files at ``path``, and return their folder.

    ``start`` begins a stream over these files that keeps its results and its checkpoint in the folder
    that it is given (see ``run_to_end`` for ``live``). This is the same folder in every call for this job and path, so a call reads only
    files that earlier ones haven't, and none if there is nothing new. Files must not change: if one that
    was read has another size or time, or is gone, all are read anew into a new folder. One call at a
    time may run for a job and path.
    """
    root = f"{checkpoint_root(spark)}/{job}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    columns = "path string, length long, modificationTime timestamp"
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    mark = str(tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))
    runs = read_if_written(spark, f"{root}/runs", "number int, folder string, mark string")
    last = runs.agg(F.max_by(F.struct(*runs.columns), "number")).first()[0]
    if last and last["mark"] == mark:
        return f"{root}/{last['folder']}"
    number = last["number"] + 1 if last else 1
    if last and spark.read.schema(columns).parquet(f"{root}/files/{last['number']}").join(
            files, files.columns, "left_anti").isEmpty():
        folder = last["folder"]
    else:
        folder = f"from-{number}"
    run_to_end(start(f"{root}/{folder}"), live)
    files.write.mode("overwrite").parquet(f"{root}/files/{number}")
    spark.createDataFrame([(number, folder, mark)], runs.schema).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return f"{root}/{folder}"


def run_to_end(query: StreamingQuery, live: bool = False) -> None:
    """Wait until a stream has read its input, raising its error if it failed.

    A ``live`` stream, which runs on a cadence, is stopped then.
    """
    if live:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
