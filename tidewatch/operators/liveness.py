"""Device liveness over event-time slots.

A slot is ``floor(t / interval)`` of a reading's whole epoch seconds. Per device and slot, ``cur``
is the newest reading of the slot and ``prev`` the newest of the slot just before (it is not the
last reading ever seen). The rule:

=====  ==========================  =========  ==================
cur    prev                        alert      status
=====  ==========================  =========  ==================
yes    yes, cur - prev <= limit    none       fine
yes    yes, cur - prev > limit     gap        timed_out
yes    no                          appeared   timed_out
no     yes                         silent     timed_out
no     no                          none       timed_out
=====  ==========================  =========  ==================

A silent slot after the last slot of any reading is not reported: the end of the data is not
silence.

Both neighbours come from one shuffle: every (device, slot) summary is emitted twice, once as
``cur`` of its own slot and once as ``prev`` of the next slot, and a single grouping on
``(oid, slot)`` pairs them. The key includes the slot, so a device sending a third of all rows is
still spread over many tasks, and partial aggregation collapses its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.alerts import alert_payload
from tidewatch.functions.time import floor_div

STATUS_CHUNK = 4096


def _roles(slot: Column, cur: Column, empty: Column) -> Column:
    return F.array(
        F.struct(slot.alias("slot"), cur.alias("cur"), empty.alias("prev")),
        F.struct((slot + 1).alias("slot"), empty.alias("cur"), cur.alias("prev")),
    )


def slot_activity(readings: DataFrame, interval: int) -> DataFrame:
    """``(oid, slot, cur_t, prev_t)`` for every slot where a device has a reading in the slot or
    in the slot before. ``readings`` needs ``oid`` and ``t``; exact copies do not matter."""
    slot = floor_div(F.col("t"), interval)
    paired = readings.select("oid", F.inline(_roles(slot, F.col("t"),
                                                    F.lit(None).cast("long"))))
    return paired.groupBy("oid", "slot").agg(F.max("cur").alias("cur_t"),
                                              F.max("prev").alias("prev_t"))


def last_slot(activity: DataFrame) -> Column:
    """The greatest slot holding any reading, as a scalar subquery."""
    return activity.where(F.col("cur_t").isNotNull()).select(F.max("slot")).scalar()


def slot_latest(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("cur_t").isNotNull()).select("oid", "slot", "cur_t", "prev_t")


def gap_alerts(activity: DataFrame, threshold: int) -> DataFrame:
    both = F.col("cur_t").isNotNull() & F.col("prev_t").isNotNull()
    return activity.where(both & (F.col("cur_t") - F.col("prev_t") > threshold)).select(
        "oid", "slot", "cur_t", "prev_t")


def silence_alerts(activity: DataFrame) -> DataFrame:
    silent = F.col("cur_t").isNull() & F.col("prev_t").isNotNull()
    return activity.where(silent & (F.col("slot") <= last_slot(activity))).select(
        "oid", "slot", F.col("prev_t").alias("last_t"))


def appearance_alerts(activity: DataFrame) -> DataFrame:
    appeared = F.col("cur_t").isNotNull() & F.col("prev_t").isNull()
    return activity.where(appeared).select("oid", "slot", "cur_t")


def alert_reasons(activity: DataFrame, threshold: int) -> DataFrame:
    """All three kinds of alerts as ``(oid, slot, reason, t)``."""
    cur, prev = F.col("cur_t"), F.col("prev_t")
    reason = (F.when(prev.isNull(), "appeared").when(cur - prev > threshold, "gap")
              .when(cur.isNull() & (F.col("slot") <= last_slot(activity)), "silent"))
    return (activity.select("oid", "slot", reason.alias("reason"), F.coalesce(cur, prev).alias("t"))
            .where("reason IS NOT NULL"))


def slot_ends(readings: DataFrame, interval: int) -> DataFrame:
    """``(oid, slot, first_t, t)``: the first and last reading time of every slot with a reading."""
    return (readings.groupBy("oid", floor_div(F.col("t"), interval).alias("slot"))
            .agg(F.min("t").alias("first_t"), F.max("t").alias("t")))


def outages(ends: DataFrame, interval: int) -> DataFrame:
    """Runs of slots without a reading of a known device: ``(oid, down_t, up_t, seconds)``, from
    ``slot_ends``, which is read three times.

    Only the edges of runs are put in order, a silence and the appearance after it, so a device that
    reports all the time adds nothing to its group however many readings it has.
    """
    edges = alert_reasons(slot_activity(ends, interval), 0).where("reason <> 'gap'")
    edges = edges.join(ends.select("oid", "slot", "first_t"), ["oid", "slot"], "left")
    later = Window.partitionBy("oid").orderBy("slot")
    paired = edges.withColumn("up_t", F.lead("first_t").over(later)).where("reason = 'silent'")
    return paired.select("oid", F.col("t").alias("down_t"), "up_t", (F.col("up_t") - F.col("t")).alias("seconds"))


def liveness_status(activity: DataFrame, threshold: int, chunk: int = STATUS_CHUNK) -> DataFrame:
    """Status of every device in every slot from its first reading to the last slot of any
    reading, gaps included.

    The slot grid is generated per device in chunks of ``chunk`` slots, redistributed by
    ``(oid, chunk)`` so a long history is expanded by many tasks, then left-joined to the
    activity on ``(oid, slot)``.
    """
    seen = activity.where(F.col("cur_t").isNotNull())
    firsts = seen.groupBy("oid").agg(F.min("slot").alias("first"))
    last = last_slot(activity)
    chunks = firsts.select("oid", "first", F.explode(
        F.sequence(F.lit(0).cast("long"), floor_div(last - F.col("first"), chunk))).alias("k"))
    lo = F.col("first") + F.col("k") * chunk
    grid = (chunks.repartition("oid", "k")
            .select("oid", F.explode(F.sequence(lo, F.least(lo + (chunk - 1), last)))
                    .alias("slot")))
    joined = grid.join(activity, ["oid", "slot"], "left")
    fine = (F.col("cur_t").isNotNull() & F.col("prev_t").isNotNull()
            & (F.col("cur_t") - F.col("prev_t") <= threshold))
    return joined.select("oid", "slot",
                         F.when(fine, F.lit("fine")).otherwise(F.lit("timed_out")).alias("status"),
                         "cur_t", "prev_t")


def _newest_first() -> Column:
    return F.struct((-F.col("t")).alias("neg_t"), "kafka_ts", "kafka_partition", "kafka_offset", "topic")


def newest_readings(readings: DataFrame, interval: int) -> DataFrame:
    """Per device and slot the newest reading, ties to the earliest ``kafka_ts``, then partition, offset and
    topic. They stand for all others of their slots. Exact copies do not matter."""
    best = F.min_by(F.struct(*readings.columns), _newest_first())
    return (readings.groupBy("oid", floor_div(F.col("t"), interval).alias("slot"))
            .agg(best.alias("best")).select("best.*"))


def disconnect_alerts(readings: DataFrame, interval: int, threshold: int,
                      stage=None) -> DataFrame:
    """Alerts ``(oid, slot, reason, t, payload)`` with reason ``appeared``, ``gap`` or ``silent``.

    The payload is that of the newest reading of the slot (or of the slot before, for a silence), with
    ``collect_time`` as UTC date-time text and the disconnect markers. Alerts are found from times alone;
    only the payloads of alerts are then looked up. ``stage`` (a function of a DataFrame) may materialise the
    times per slot, which both the pairing and the last-slot subquery read.
    """
    activity = slot_activity(readings, interval)
    alerts = alert_reasons(activity if stage is None else stage(activity), threshold)
    first = F.min_by("payload", F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic"))
    found = alerts.join(readings, ["oid", "t"]).groupBy("oid", "slot", "reason", "t").agg(first.alias("payload"))
    return found.select("oid", "slot", "reason", "t", alert_payload(F.col("payload"), F.col("t")).alias("payload"))


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """The alert of each device's last slot."""
    best = F.max_by(F.struct("slot", "reason", "t", "payload"), "slot").alias("a")
    return alerts.groupBy("oid").agg(best).select("oid", "a.*")
