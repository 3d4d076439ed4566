"""The scored history: a set of JSON members, each with the score of its latest write.

The write log ``(write_seq, member, score)`` is folded into a store that outlives each batch of writes. It
knows the numbers of all writes that it has applied, so a write counts once, however often and in
whatever order batches bring it. Members are spread over buckets, and a batch rewrites only the buckets
that its members are in. Within a bucket they lie by the UTC day of their score, so that a time-window scan
reads only the days that can hold the window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.time import utc_date_text
from tidewatch.session import stage_table
from tidewatch.sources.jsontext import json_table
from tidewatch.sources.numbers import merge_blocks, not_in_blocks, number_blocks
from tidewatch.sources.parquet import read_if_written

MEMBER_SCHEMA = {"name": "text", "oid": "text", "value": "lenient_double", "collect_time": "text"}
STATE_COLUMNS = ["member", "score", "writes", "last_seq"]


def fold_log(log: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct member text: the score of its highest ``write_seq``, its number of
    writes and that sequence number. Exact text comparison: equal JSON written differently is a
    different member."""
    return log.groupBy("member", *keys).agg(
        F.max_by("score", "write_seq").alias("score"),
        F.count(F.lit(1)).alias("writes"),
        F.max("write_seq").alias("last_seq"))


def parse_members(state: DataFrame, keep: list[str]) -> DataFrame:
    """Parse ``member`` into ``name, oid, value, collect_time``; members that are not a JSON
    object are dropped."""
    return json_table(state, "member", MEMBER_SCHEMA, keep=keep)[0]


class HistoryStore:
    """The state of the history in a folder, for one writer at a time.

    Each change writes new files next to those it replaces, which stay readable, and then adds one row to
    the table of versions: a stop before that leaves the earlier version current.
    """

    _VERSIONS = "version int, buckets int, parts map<int,string>, applied string"
    _STATE = "member string, score double, writes long, last_seq long, part string, bucket int, day string"

    def __init__(self, path: str, buckets: int = 8):
        """``buckets`` counts for a new store only. Choose as many as make one easy to rewrite."""
        self.path, self.buckets = path.rstrip("/"), buckets

    def _current(self, spark: SparkSession) -> Row:
        """The current version: where each bucket lies, and the set of applied writes."""
        written = read_if_written(spark, f"{self.path}/versions", self._VERSIONS)
        newest = written.agg(F.max_by(F.struct(*written.columns), "version")).first()[0]
        return newest or Row(version=0, buckets=self.buckets, parts={}, applied=None)

    def _members(self, spark: SparkSession, parts: dict[int, str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self._STATE)
        root = f"{self.path}/members"
        return spark.read.schema(self._STATE).option("basePath", root).parquet(
            *[f"{root}/part={part}/bucket={bucket}" for bucket, part in sorted(parts.items())])

    def state(self, spark: SparkSession) -> DataFrame:
        """``(member, score, writes, last_seq, day)`` of every member."""
        return self._members(spark, self._current(spark)["parts"]).drop("part", "bucket")

    def apply(self, spark: SparkSession, log: DataFrame) -> bool:
        """Apply the writes of ``log`` that the store doesn't have yet; returns whether there were any.

        An older write that comes late is counted, but the newest one decides the score.
        """
        now = self._current(spark)
        applied = read_if_written(spark, f"{self.path}/applied/{now['applied']}", "block long, bits binary")
        log = log.select("write_seq", "member", "score").dropDuplicates(["write_seq"])
        new = stage_table(not_in_blocks(log, "write_seq", applied).withColumn(
            "bucket", F.pmod(F.xxhash64("member"), F.lit(now["buckets"])).cast("int")), "history_writes")
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return False
        old = self._members(spark, {b: part for b, part in now["parts"].items() if b in touched})
        merged = fold_log(new, "bucket").select("bucket", *STATE_COLUMNS).union(old.select("bucket", *STATE_COLUMNS))
        merged = merged.groupBy("bucket", "member").agg(
            F.max_by("score", "last_seq").alias("score"), F.sum("writes").alias("writes"), F.max("last_seq").alias("last_seq"))
        part = f"{now['version'] + 1}-{uuid.uuid4().hex}"
        (merged.withColumn("day", utc_date_text(F.col("score"))).repartition("bucket", "day")
         .write.partitionBy("bucket", "day").parquet(f"{self.path}/members/part={part}"))
        merge_blocks(number_blocks(new, "write_seq").union(applied)).write.parquet(f"{self.path}/applied/{part}")
        version = (now["version"] + 1, now["buckets"], {**now["parts"], **dict.fromkeys(touched, part)}, part)
        spark.createDataFrame([version], self._VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return True

    def scan(self, spark: SparkSession, start: float, end: float) -> DataFrame:
        """Members with ``start <= score <= end``, reading only the days that overlap the window (the day
        filter is a partition filter, the score filter is pushed into the Parquet scan)."""
        first = F.date_from_unix_date(F.lit(int(start // 86_400))).cast("string")
        last = F.date_from_unix_date(F.lit(int(end // 86_400))).cast("string")
        return self.state(spark).where(F.col("day").between(first, last) & F.col("score").between(start, end))
