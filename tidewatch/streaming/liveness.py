"""The disconnect detector on a stream, with results that don't depend on order or batches.

The state is a table: each batch adds the newest reading of every device and slot that it holds.
The newest of the newest is the same in any order and with copies, so a late reading corrects what
follows from its slot, however late it is, and devices without new input need no wake-up. A batch
that runs again replaces its own rows, and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.liveness import newest_readings
from tidewatch.operators.readings import OFFSET_KEY, message_fields
from tidewatch.session import stage_table, staged_table
from tidewatch.sources.merged import MergedTable
from tidewatch.sources.parquet import read_if_written
from tidewatch.sources.sinks import write_batch
from tidewatch.streaming.feed import MessageLog, follow

SLOTS = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, oid string, "
         "t long, payload string")
ALERT_SCHEMA = "oid string, slot long, reason string, t long, payload string"


def _slots(folder: str, interval: int) -> MergedTable:
    return MergedTable(f"{folder}/slots", SLOTS, lambda rows: newest_readings(rows, interval))


def keep_slots(feed: DataFrame, folder: str, interval: int, trigger: str | None = None) -> StreamingQuery:
    """Keep the newest reading per device and slot of a feed stream in ``folder``.

    Messages that can't be read go to ``folder/rejects``, once each and with the reason; consumed offsets
    are audited for each batch.
    """
    slots, log = _slots(folder, interval), MessageLog(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        # In a table, as the texts of a batch may not fit into memory, and offsets are then read without them.
        fields = message_fields(batch).select(*OFFSET_KEY, "kafka_ts", "oid", "t", "payload", "reason")
        with staged_table(fields, "decoded_batch") as fields:
            slots.add(newest_readings(fields.where("reason IS NULL").drop("reason"), interval), batch_id)
            new = log.new(fields.select(*OFFSET_KEY, "kafka_ts", "reason"), batch_id)
            write_batch(new.where("reason IS NOT NULL"), f"{folder}/rejects", batch_id)

    return follow(feed, folder, each, trigger)


def kept_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The readings kept by ``keep_slots``: all that the liveness operators need. A slot that several
    batches held has a row of each."""
    return _slots(folder, 1).parts(spark)


def publish_alerts(alerts: DataFrame, path: str, kafka: dict | None = None) -> DataFrame:
    """Publish what has changed in ``alerts`` since the last call, and return that.

    The table at ``path`` has all that was ever published: an alert is in it once, and again if a late
    reading changed its reason, time or payload. An alert that no longer holds is withdrawn by a row without a
    reason. With ``kafka`` options (``kafka.bootstrap.servers`` and ``topic``) these rows are sent there
    first, unkeyed, as their payload; a stop between the two steps sends them again.
    """
    spark = alerts.sparkSession
    log = read_if_written(spark, path, f"{ALERT_SCHEMA}, revision long")
    content = lambda rows: F.xxhash64(*[rows[c] for c in ("reason", "t", "payload")])
    now = stage_table(alerts.select("oid", "slot", "reason", "t", "payload", content(alerts).alias("is")), "alerts_now")
    if log.isEmpty():
        new = now.select("oid", "slot", "reason", "t", "payload", F.lit(1).cast("long").alias("revision"))
    else:
        old = log.select("oid", "slot", "revision", content(log).alias("was"), F.col("reason").isNotNull().alias("stands"))
        old = old.groupBy("oid", "slot").agg(F.max(F.struct("revision", "was", "stands")).alias("old"))
        # Payloads are compared by their hashes, and only those that changed are looked up.
        changed = now.select("oid", "slot", "is").join(old, ["oid", "slot"], "full").where(
            F.when(F.col("is").isNull(), F.col("old.stands")).otherwise(~F.col("is").eqNullSafe(F.col("old.was"))))
        changed = stage_table(changed.select("oid", "slot", (F.coalesce("old.revision", F.lit(0)) + 1).alias("revision")),
                              "alert_changes")
        new = changed.join(now, ["oid", "slot"], "left").select("oid", "slot", "reason", "t", "payload", "revision")
    if kafka:
        new.select(F.col("payload").alias("value")).write.format("kafka").options(**kafka).save()
    new.write.mode("append").parquet(path)
    return new


def standing_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The published alerts that hold, each in its last form."""
    log = read_if_written(spark, path, f"{ALERT_SCHEMA}, revision long")
    # As a table its size is known, so alerts stay where they are read unless very many were revised.
    revised = stage_table(log.where("revision > 1").groupBy("oid", "slot").agg(F.max("revision").alias("last")), "revised_alerts")
    return (log.join(revised, ["oid", "slot"], "left").where("reason IS NOT NULL AND revision = coalesce(last, 1)")
            .select("oid", "slot", "reason", "t", "payload"))
