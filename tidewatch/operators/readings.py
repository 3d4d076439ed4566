"""Decoding landed device messages into typed readings.

A feed row carries Kafka's columns ``(topic, kafka_partition, kafka_offset, kafka_ts, msg_key,
msg_value)``. Rows equal in ``(topic, kafka_partition, kafka_offset)`` are copies of one message
(re-landed batches); a producer retry is a new offset and counts as a new message.

Everything here is column expressions: the bytes are validated as UTF-8 and parsed once, and each
field is typed from its JSON token type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.json import json_number, json_string, materialize, with_json_fields
from tidewatch.functions.time import (clock_micros, epoch_seconds, is_clock_text,
                                      nearest_day_micros)

OFFSET_KEY = ["topic", "kafka_partition", "kafka_offset"]
FEED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
               "msg_key binary, msg_value binary")

# Why a message is no reading; the first that applies.
NO_VALUE, BAD_TEXT, BAD_JSON = "null value", "invalid UTF-8", "not a JSON object"
NO_DEVICE, BAD_TIME = "oid missing, empty or not a string", "collect_time not HH:MM:SS:ffffff"


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8; null when null or not valid UTF-8 (no replacement characters)."""
    return F.try_validate_utf8(data.cast("string"))


def decode_messages(feed: DataFrame) -> DataFrame:
    """Adds ``key_text``, ``value_text`` and ``value_valid`` (false only for a present but
    invalid value)."""
    return feed.select(
        "*",
        utf8_text(F.col("msg_key")).alias("key_text"),
        utf8_text(F.col("msg_value")).alias("value_text"),
    ).withColumn("value_valid", F.col("msg_value").isNull() | F.col("value_text").isNotNull())


def dedupe_offsets(df: DataFrame) -> DataFrame:
    """One row per ``(topic, kafka_partition, kafka_offset)``. Copies are identical rows, so which
    copy survives does not matter."""
    return df.dropDuplicates(OFFSET_KEY)


def message_fields(feed: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row with its decoded fields and a rejection ``reason`` (null for a reading).

    Columns: the offset key, ``kafka_ts``, ``payload`` (the value text), ``is_object``, ``oid``
    (non-empty JSON string), ``value`` (JSON number as double), ``clock`` (valid
    ``HH:MM:SS:ffffff`` text), ``event_micros``, ``t`` and ``reason``, and the fields named in ``texts``
    where they are JSON strings.
    """
    text = utf8_text(F.col("msg_value"))
    step = feed.select(*OFFSET_KEY, "kafka_ts",
                       F.col("msg_value").isNull().alias("_null"), text.alias("payload"))
    step = with_json_fields(step, "payload", ["oid", "value", "collect_time", *texts])
    obj = F.col("_obj")
    oid, clock = json_string(obj["oid"]), json_string(obj["collect_time"])
    # Behind a generator again, as all that follows refers to these columns many times.
    step = materialize(step, is_object=obj.isNotNull(), oid=F.when(F.char_length(oid) > 0, oid),
                       value=json_number(obj["value"]), clock=F.when(is_clock_text(clock), clock),
                       **{name: json_string(obj[name]) for name in texts}).drop("_obj")
    event = nearest_day_micros(clock_micros(F.col("clock")), F.col("kafka_ts"))
    reason = (F.when(F.col("_null"), F.lit(NO_VALUE))
              .when(F.col("payload").isNull(), F.lit(BAD_TEXT))
              .when(~F.col("is_object"), F.lit(BAD_JSON))
              .when(F.col("oid").isNull(), F.lit(NO_DEVICE))
              .when(F.col("clock").isNull(), F.lit(BAD_TIME)))
    return (step.withColumn("event_micros", F.when(F.col("clock").isNotNull(), event))
            .withColumn("t", epoch_seconds(F.col("event_micros")))
            .withColumn("reason", reason).drop("_null"))


def readings(feed: DataFrame) -> DataFrame:
    """Valid readings, copies not removed (every consumer here is insensitive to exact copies
    or removes them itself)."""
    return message_fields(feed).where(F.col("reason").isNull()).drop("reason")
