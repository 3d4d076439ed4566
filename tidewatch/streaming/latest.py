"""The newest full reading of every device, kept up to date from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.readings import OFFSET_KEY, message_fields
from tidewatch.sources.merged import MergedTable
from tidewatch.streaming.runner import _trigger

#: Text fields of a reading, spelled as devices send them.
TEXTS = ("asset_id", "attr_id", "attr_name", "warring_state", "warring_name")
_COLUMNS = [*OFFSET_KEY, "kafka_ts", "event_micros", "value", *TEXTS]


def _newest(rows: DataFrame) -> DataFrame:
    """One row per device: that of the latest event, and of several the one that the broker had first."""
    order = F.struct((-F.col("event_micros")).alias("age"), "kafka_ts", *OFFSET_KEY)
    return rows.groupBy("oid").agg(F.min_by(F.struct(*_COLUMNS), order).alias("r")).select("oid", "r.*")


def _table(folder: str) -> MergedTable:
    texts = ", ".join(f"{name} string" for name in TEXTS)
    return MergedTable(f"{folder}/latest", "oid string, topic string, kafka_partition int, kafka_offset long, "
                       f"kafka_ts timestamp, event_micros long, value double, {texts}", _newest)


def keep_latest(feed: DataFrame, folder: str, trigger: str | None = None) -> StreamingQuery:
    """Upsert the readings of a feed stream into the snapshot in ``folder``.

    A reading never replaces a newer one, however late it comes. Copies of messages, a batch that runs
    again and a restart change nothing.
    """
    latest = _table(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        readings = message_fields(batch, TEXTS).where("reason IS NULL")
        latest.add(_newest(readings.select("oid", *_COLUMNS)), batch_id)

    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, trigger).start()


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot: ``(oid, event_ts, value, ...)`` with the reading's own text fields."""
    return _table(folder).read(spark).select("oid", F.timestamp_micros("event_micros").alias("event_ts"), "value", *TEXTS)
