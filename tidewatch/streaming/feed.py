"""Streams over a message feed: which messages are new, landing them decoded, and counting equal ones.

A feed stream has the landed table's columns; ``kafka_feed`` reads them from a Kafka topic when the
connector is on the classpath, and ``stream_table`` follows a landed table. A message is known by its topic,
partition and offset. Its copies may come in any batch, however late, and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.time import floor_div, floor_timestamp, utc_date_text
from tidewatch.operators.readings import (BAD_JSON, BAD_TEXT, BAD_TIME, NO_DEVICE, NO_VALUE, OFFSET_KEY,
                                          decode_messages, message_fields)
from tidewatch.session import stage_table, staged_table
from tidewatch.sources.merged import MergedTable
from tidewatch.sources.numbers import in_blocks, merge_blocks, not_in_blocks, number_blocks
from tidewatch.sources.parquet import read_if_written
from tidewatch.sources.sinks import write_batch
from tidewatch.streaming.runner import _trigger

PARTITION = OFFSET_KEY[:2]
READINGS = ("topic string, kafka_partition int, kafka_offset long, oid string, value double, event_ts timestamp, t long, "
            "kafka_ts timestamp, payload string")
REJECTS = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, reason string"


def kafka_feed(spark: SparkSession, brokers: str, topics: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a feed stream (needs the Spark Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """``(topic, kafka_partition, messages, ranges)`` of distinct messages; ranges end before their end.

    Successive offsets make a range. They are put in order in blocks of a million, so a range may be cut
    there, and a partition with very many messages is spread over tasks.
    """
    nth = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset"))
    runs = (messages.select(*OFFSET_KEY, floor_div(F.col("kafka_offset"), 1 << 20).alias("block"))
            .withColumn("run", F.col("kafka_offset") - nth).groupBy(*PARTITION, "block", "run")
            .agg(F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset")))
    return runs.groupBy(*PARTITION).agg(
        F.sum(F.col("until_offset") - F.col("from_offset")).alias("messages"),
        F.sort_array(F.collect_list(F.struct("from_offset", "until_offset"))).alias("ranges"))


class MessageLog:
    """What a stream has consumed: the set of offsets, and an audit row for each batch and partition.

    An audit row has the number of messages that the batch was first to bring, and the ranges of their
    offsets. No offset is in two rows.
    """

    def __init__(self, folder: str):
        self.consumed = MergedTable(f"{folder}/consumed", "topic string, kafka_partition int, block long, bits binary",
                                    lambda rows: merge_blocks(rows, PARTITION))
        self.audit = MergedTable(f"{folder}/audit", "batch long, topic string, kafka_partition int, messages long, "
                                 "ranges array<struct<from_offset:long,until_offset:long>>", lambda rows: rows)

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a batch that none before it had, once each; they are recorded.

        Offsets alone are counted to find copies. The messages themselves stay where they are read, except
        those that the batch has several times. ``rows`` are read more than once, so they should be
        a table, or be decoded afterwards.
        """
        before = self.consumed.read(rows.sparkSession, batch_id)
        offsets = rows.groupBy(*OFFSET_KEY).agg(F.count("*").alias("copies"))
        offsets = not_in_blocks(offsets, "kafka_offset", before, PARTITION).persist()
        self.audit.add(offset_ranges(offsets).select(F.lit(batch_id).cast("long").alias("batch"), "*"), batch_id)
        self.consumed.add(number_blocks(offsets, "kafka_offset", PARTITION), batch_id)
        # As a table its size is known, so it is sent to the messages unless it is large.
        repeated = stage_table(number_blocks(offsets.where("copies > 1"), "kafka_offset", PARTITION), "repeated_offsets")
        offsets.unpersist()
        new = not_in_blocks(rows, "kafka_offset", before, PARTITION)
        return not_in_blocks(new, "kafka_offset", repeated, PARTITION).union(
            in_blocks(new, "kafka_offset", repeated, PARTITION).dropDuplicates(OFFSET_KEY))


def follow(feed: DataFrame, folder: str, each, trigger: str | None = None) -> StreamingQuery:
    """Run ``each(batch, batch_id)`` on a stream, with its checkpoint in ``folder``."""
    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, trigger).start()


def land_decoded(feed: DataFrame, folder: str, trigger: str | None = None) -> StreamingQuery:
    """Land each message of a stream once, decoded: as a reading, by its UTC date, or as a reject with its
    reason. A batch that runs again replaces its own rows."""
    log = MessageLog(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Decoded once into a table, from which offsets are read without the texts.
        with staged_table(message_fields(batch), "decoded_batch") as fields:
            new = log.new(fields, batch_id)
            good = new.where("reason IS NULL").withColumn("event_ts", F.timestamp_micros("event_micros"))
            good = good.select(*OFFSET_KEY, "oid", "value", "event_ts", "t", "kafka_ts", "payload",
                               utc_date_text(F.col("t")).alias("event_date"))
            write_batch(good, f"{folder}/readings", batch_id, by=("event_date",))
            write_batch(new.where("reason IS NOT NULL").select(*OFFSET_KEY, "kafka_ts", "reason"), f"{folder}/rejects", batch_id)

    return follow(feed, folder, each, trigger)


def landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that ``land_decoded`` has landed."""
    return read_if_written(spark, f"{folder}/readings", READINGS)


def landing_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition its range of offsets and how many were read, rejected for each reason, or never
    came, from the tables of ``land_decoded``."""
    good = landed_readings(spark, folder).select(*OFFSET_KEY, F.lit("reading").alias("reason"))
    bad = read_if_written(spark, f"{folder}/rejects", REJECTS).select(*OFFSET_KEY, "reason")
    names = {"readings": "reading", "no_value": NO_VALUE, "bad_text": BAD_TEXT, "bad_json": BAD_JSON,
             "no_device": NO_DEVICE, "bad_time": BAD_TIME}
    first, end = F.min("kafka_offset"), F.max("kafka_offset") + 1
    return good.union(bad).groupBy("topic", "kafka_partition").agg(
        first.alias("from_offset"), end.alias("until_offset"),
        *[F.count_if(F.col("reason") == reason).alias(name) for name, reason in names.items()],
        (end - first - F.count(F.lit(1))).alias("missing"))


def message_counts(folder: str) -> MergedTable:
    """Equal (key, value) messages per window of broker time, as kept by ``keep_message_counts``."""
    keys = ["window_start", "key_text", "value_text"]
    return MergedTable(f"{folder}/counts", "window_start timestamp, key_text string, value_text string, n long",
                       lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n")))


def keep_message_counts(feed: DataFrame, folder: str, seconds: int = 5, trigger: str | None = None) -> StreamingQuery:
    """Count equal messages of a feed stream per window of broker time."""
    log, counts = MessageLog(folder), message_counts(folder)
    start: Column = floor_timestamp(F.col("kafka_ts"), seconds)

    def each(batch: DataFrame, batch_id: int) -> None:
        new = decode_messages(log.new(batch, batch_id)).select(start.alias("window_start"), "key_text", "value_text")
        counts.add(new.groupBy("window_start", "key_text", "value_text").agg(F.count("*").alias("n")), batch_id)

    return follow(feed, folder, each, trigger)
