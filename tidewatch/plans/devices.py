"""Device-feed jobs: decoding landed messages, event time, liveness and disconnect alerts.

Alerts, status, counts and ledgers read the feed as a stream to its end (``tidewatch.streaming``);
the other jobs read the table. All share the decoding and the liveness rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.alerts import alert_payload
from tidewatch.functions.replace import QUOTE_FIXES, replace_many
from tidewatch.functions.time import utc_datetime_text
from tidewatch.operators import liveness as L
from tidewatch.operators.readings import (FEED_SCHEMA, OFFSET_KEY, decode_messages, dedupe_offsets,
                                          message_fields, readings)
from tidewatch.session import run_folder, stage_table
from tidewatch.sources.merged import MergedTable
from tidewatch.sources.tables import read_table, stream_table, table_files
from tidewatch.streaming import feed as feed_streams
from tidewatch.streaming import totals
from tidewatch.streaming.latest import keep_latest, latest_readings
from tidewatch.streaming.liveness import ALERT_SCHEMA, keep_slots, kept_slots, publish_alerts, standing_alerts
from tidewatch.streaming.runner import read_new_files


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_feed")


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "device_feed", FEED_SCHEMA)


def _follow(spark: SparkSession, tables_dir: str, job: str, start) -> str:
    """The folder of a job on the feed stream, up to date with all files of the feed."""
    return read_new_files(spark, job, table_files(tables_dir, "device_feed"),
                          lambda folder: start(_feed_stream(spark, tables_dir), folder))


def decode_device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings once per offset, landed in a table by UTC event date; rejected messages are set aside
    with offset and reason."""
    return feed_streams.landed_readings(spark, _follow(spark, tables_dir, "feed_landing", feed_streams.land_decoded))


def reading_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full event timestamps of readings whose clock text is valid (device id not required)."""
    fields = dedupe_offsets(message_fields(_feed(spark, tables_dir))
                            .where(F.col("clock").isNotNull()))
    return fields.select(*OFFSET_KEY, F.timestamp_micros("event_micros").alias("event_ts"), "t",
                         utc_datetime_text(F.col("t")).alias("event_time_text"))


def alert_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as an alert record: own fields, date-time ``collect_time``, markers."""
    rows = dedupe_offsets(readings(_feed(spark, tables_dir)))
    return rows.select(*OFFSET_KEY, "oid", "t",
                       alert_payload(F.col("payload"), F.col("t")).alias("payload"))


def kafka_utf8_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values as text once per offset; invalid UTF-8 gives null and is flagged."""
    decoded = decode_messages(dedupe_offsets(_feed(spark, tables_dir)))
    return decoded.select(*OFFSET_KEY, "key_text", "value_text", "value_valid")


def kafka_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal (key, value) messages per 5-second window of broker time."""
    folder = _follow(spark, tables_dir, "kafka_message_counts", feed_streams.keep_message_counts)
    return feed_streams.message_counts(folder).read(spark)


def payload_quote_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text with ``u'`` and ``'`` replaced by a double quote in one pass."""
    decoded = decode_messages(dedupe_offsets(_feed(spark, tables_dir)))
    return (decoded.where(F.col("value_text").isNotNull())
            .select(*OFFSET_KEY, replace_many(F.col("value_text"), QUOTE_FIXES).alias("replaced")))


def _totals(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the running figures of the feed."""
    return _follow(spark, tables_dir, "feed_totals", totals.keep_totals)


def kafka_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets consumed per topic partition (first, exclusive end, distinct messages), from the audit
    rows that the stream wrote for each batch."""
    audit = feed_streams.MessageLog(_totals(spark, tables_dir)).audit.read(spark)
    return audit.groupBy("topic", "kafka_partition").agg(
        F.min(F.col("ranges")[0]["from_offset"]).alias("from_offset"),
        F.max(F.element_at("ranges", -1)["until_offset"]).alias("until_offset"), F.sum("messages").alias("messages"))


def running_count_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per device id since the stream started."""
    return totals.device_counts(_totals(spark, tables_dir)).read(spark)


def running_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count and mean of JSON-number values since the stream started."""
    return totals.value_sums(_totals(spark, tables_dir)).read(spark).select(
        F.col("total").alias("value_sum"), F.col("n").alias("value_count"), F.try_divide("total", "n").alias("value_mean"))


def device_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest full reading of every device, from a snapshot that the stream updates."""
    return latest_readings(spark, _follow(spark, tables_dir, "device_latest_readings", keep_latest))


def _activity(spark: SparkSession, tables_dir: str, interval: int) -> DataFrame:
    return L.slot_activity(readings(_feed(spark, tables_dir)), interval)


def device_slot_latest(spark: SparkSession, tables_dir: str, interval: int = 5) -> DataFrame:
    return L.slot_latest(_activity(spark, tables_dir, interval))


def device_gap_alerts(spark: SparkSession, tables_dir: str, interval: int = 5,
                      threshold: int = 3) -> DataFrame:
    return L.gap_alerts(_activity(spark, tables_dir, interval), threshold)


def device_silence_alerts(spark: SparkSession, tables_dir: str, interval: int = 5) -> DataFrame:
    activity = stage_table(_activity(spark, tables_dir, interval), "device_activity")
    return L.silence_alerts(activity)


def device_appearance_alerts(spark: SparkSession, tables_dir: str,
                             interval: int = 5) -> DataFrame:
    return L.appearance_alerts(_activity(spark, tables_dir, interval))


def _slots(spark: SparkSession, tables_dir: str, interval: int) -> tuple[DataFrame, str]:
    """The readings that decide the slots, and their folder; jobs with slots of one length share it."""
    folder = _follow(spark, tables_dir, f"slots_of_{interval}", lambda feed, folder: keep_slots(feed, folder, interval))
    return kept_slots(spark, folder), folder


def device_liveness_status(spark: SparkSession, tables_dir: str, interval: int = 5,
                           threshold: int = 10) -> DataFrame:
    """Status of every known device in every slot, from the feed read as a stream."""
    activity = L.slot_activity(_slots(spark, tables_dir, interval)[0], interval)
    return L.liveness_status(stage_table(activity, "device_activity"), threshold)


def device_liveness_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts (5-second slots, 3-second threshold) without payload, from the feed read as a stream;
    late readings undo those that they disprove."""
    activity = L.slot_activity(_slots(spark, tables_dir, 5)[0], 5)
    return L.alert_reasons(stage_table(activity, "device_activity"), 3)


def device_outage_report(spark: SparkSession, tables_dir: str, interval: int = 5) -> DataFrame:
    """Every run of slots in which a known device was silent: its last reading before, its first
    after and the seconds between them (both null while it is away)."""
    ends = L.slot_ends(readings(_feed(spark, tables_dir)), interval)
    return L.outages(stage_table(ends, "device_slots"), interval)


def feed_landing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every offset of each partition: a reading, rejected and why, or missing."""
    return feed_streams.landing_ledger(spark, _follow(spark, tables_dir, "feed_landing", feed_streams.land_decoded))


def _alerts(spark: SparkSession, tables_dir: str, interval: int, threshold: int) -> DataFrame:
    """The alerts that hold, after publishing what has changed in them."""
    slots, folder = _slots(spark, tables_dir, interval)
    alerts = L.disconnect_alerts(slots, interval, threshold, stage=lambda df: stage_table(df, "device_activity"))
    path = f"{folder}/alerts_over_{threshold}"
    publish_alerts(alerts, path)
    return standing_alerts(spark, path)


def disconnect_alerts_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disconnect alerts with 7-second slots and a 5-second threshold."""
    return _alerts(spark, tables_dir, 7, 5)


def disconnect_alerts_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disconnect alerts with 5-second slots and a 3-second threshold."""
    return _alerts(spark, tables_dir, 5, 3)


def disconnect_alerts_redis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts (5-second slots, 3-second threshold) appended to a queue table and upserted into a
    keyed snapshot of the latest alert per device; returns the snapshot."""
    folder = run_folder(spark, "disconnect_alerts_redis")
    latest = MergedTable(f"{folder}/latest", ALERT_SCHEMA, L.latest_alerts)
    latest.add(L.latest_alerts(_alerts(spark, tables_dir, 5, 3)), 0)
    return latest.read(spark)


_FEED_CTE = """
WITH f AS (SELECT * FROM device_feed
           QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1),
m AS (SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value,
             try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS payload FROM f),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj FROM m),
r AS (SELECT *,
        CASE WHEN json_type(obj, '$.oid') = 'VARCHAR' AND length(obj->>'oid') > 0 THEN obj->>'oid' END AS oid,
        CASE WHEN json_type(obj, '$.collect_time') = 'VARCHAR'
              AND regexp_full_match(obj->>'collect_time', '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]:[0-9]{6}')
             THEN obj->>'collect_time' END AS clock,
        CASE WHEN json_type(obj, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(obj->'$.value' AS DOUBLE) END AS value
      FROM j),
e AS (SELECT *, epoch_us(kafka_ts) AS k,
        (CAST(substr(clock, 1, 2) AS BIGINT) * 3600 + CAST(substr(clock, 4, 2) AS BIGINT) * 60
         + CAST(substr(clock, 7, 2) AS BIGINT)) * 1000000 + CAST(substr(clock, 10, 6) AS BIGINT) AS tod
      FROM r WHERE clock IS NOT NULL),
ev AS (SELECT *, k - (k % 86400000000) + tod
                 + CASE WHEN tod - (k % 86400000000) >= 43200000000 THEN -86400000000
                        WHEN tod - (k % 86400000000) < -43200000000 THEN 86400000000 ELSE 0 END AS em
       FROM e),
rd AS (SELECT *, em // 1000000 AS t FROM ev WHERE oid IS NOT NULL)
"""

DECODE_DEVICE_READINGS_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, kafka_offset, oid, value, make_timestamp(em) AS event_ts, t, kafka_ts, payload
FROM rd"""

READING_EVENT_TIME_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, kafka_offset, make_timestamp(em) AS event_ts, em // 1000000 AS t,
       strftime(make_timestamp((em // 1000000) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time_text
FROM ev"""

_MARKERS = """json_object('collect_time', strftime(make_timestamp({t} * 1000000), '%Y-%m-%d %H:%M:%S'),
                          'warning_state', 'event', 'warning_name', '断线')"""

ALERT_PAYLOADS_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, kafka_offset, oid, t,
       CAST(json_merge_patch(payload, """ + _MARKERS.format(t="t") + """) AS VARCHAR) AS payload
FROM rd"""

KAFKA_UTF8_DECODE_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, kafka_offset, key_text, payload AS value_text,
       (msg_value IS NULL OR payload IS NOT NULL) AS value_valid
FROM m"""

KAFKA_MESSAGE_COUNTS_SQL = _FEED_CTE + """
SELECT make_timestamp((epoch_us(kafka_ts) // 5000000) * 5000000) AS window_start, key_text,
       payload AS value_text, CAST(count(*) AS BIGINT) AS n
FROM m GROUP BY ALL"""

PAYLOAD_QUOTE_REPLACE_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, kafka_offset, replace(replace(payload, 'u''', '"'), '''', '"') AS replaced
FROM m WHERE payload IS NOT NULL"""

KAFKA_OFFSET_AUDIT_SQL = """
SELECT topic, kafka_partition, min(kafka_offset) AS from_offset, max(kafka_offset) + 1 AS until_offset,
       CAST(count(DISTINCT kafka_offset) AS BIGINT) AS messages
FROM device_feed GROUP BY ALL"""

RUNNING_COUNT_BY_DEVICE_SQL = _FEED_CTE + """
SELECT oid, CAST(count(*) AS BIGINT) AS n FROM r WHERE oid IS NOT NULL GROUP BY oid"""

RUNNING_VALUE_STATS_SQL = _FEED_CTE + """
SELECT CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS value_sum, CAST(count(value) AS BIGINT) AS value_count,
       CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(value), 0) AS value_mean
FROM r"""

DEVICE_LATEST_READINGS_SQL = _FEED_CTE + """
SELECT oid, make_timestamp(em) AS event_ts, value, """ + ", ".join(
    f"CASE WHEN json_type(obj, '$.{name}') = 'VARCHAR' THEN obj->>'{name}' END AS {name}"
    for name in ("asset_id", "attr_id", "attr_name", "warring_state", "warring_name")) + """
FROM rd QUALIFY row_number() OVER (PARTITION BY oid ORDER BY em DESC, kafka_ts, topic, kafka_partition, kafka_offset) = 1"""

_SLOTS = """,
s AS (SELECT oid, t // {interval} AS slot, max(t) AS t FROM rd GROUP BY 1, 2),
pairs AS (SELECT coalesce(c.oid, p.oid) AS oid, coalesce(c.slot, p.slot + 1) AS slot, c.t AS cur_t, p.t AS prev_t
          FROM s c FULL JOIN s p ON c.oid = p.oid AND c.slot = p.slot + 1),
mx AS (SELECT max(slot) AS m FROM s)
"""

DEVICE_SLOT_LATEST_SQL = _FEED_CTE + _SLOTS.format(interval=5) + """
SELECT oid, slot, cur_t, prev_t FROM pairs WHERE cur_t IS NOT NULL"""

DEVICE_GAP_ALERTS_SQL = _FEED_CTE + _SLOTS.format(interval=5) + """
SELECT oid, slot, cur_t, prev_t FROM pairs WHERE cur_t - prev_t > 3"""

DEVICE_SILENCE_ALERTS_SQL = _FEED_CTE + _SLOTS.format(interval=5) + """
SELECT oid, slot, prev_t AS last_t FROM pairs, mx WHERE cur_t IS NULL AND slot <= m"""

DEVICE_APPEARANCE_ALERTS_SQL = _FEED_CTE + _SLOTS.format(interval=5) + """
SELECT oid, slot, cur_t FROM pairs WHERE prev_t IS NULL"""

DEVICE_LIVENESS_STATUS_SQL = _FEED_CTE + _SLOTS.format(interval=5) + """,
grid AS (SELECT oid, unnest(range(first, m + 1)) AS slot
         FROM (SELECT oid, min(slot) AS first FROM s GROUP BY oid), mx)
SELECT g.oid, g.slot,
       CASE WHEN p.cur_t - p.prev_t <= 10 THEN 'fine' ELSE 'timed_out' END AS status, p.cur_t, p.prev_t
FROM grid g LEFT JOIN pairs p USING (oid, slot)"""

_ALERTS = _FEED_CTE + """,
ranked AS (SELECT oid, t // {interval} AS slot, t, payload,
                  row_number() OVER (PARTITION BY oid, t // {interval}
                                     ORDER BY t DESC, kafka_ts, kafka_partition, kafka_offset, topic) AS rn
           FROM rd),
s AS (SELECT oid, slot, t, payload FROM ranked WHERE rn = 1),
mx AS (SELECT max(slot) AS m FROM s),
pairs AS (SELECT coalesce(c.oid, p.oid) AS oid, coalesce(c.slot, p.slot + 1) AS slot,
                 c.t AS ct, c.payload AS cp, p.t AS pt, p.payload AS pp
          FROM s c FULL JOIN s p ON c.oid = p.oid AND c.slot = p.slot + 1),
alerts AS (
  SELECT oid, slot,
         CASE WHEN ct IS NOT NULL AND pt IS NULL THEN 'appeared'
              WHEN ct - pt > {threshold} THEN 'gap'
              WHEN ct IS NULL AND slot <= m THEN 'silent' END AS reason,
         coalesce(ct, pt) AS t, coalesce(cp, pp) AS src
  FROM pairs, mx)
"""

_ALERT_ROWS = """
SELECT oid, slot, reason, t, CAST(json_merge_patch(src, """ + _MARKERS.format(t="t") + """) AS VARCHAR) AS payload
FROM alerts WHERE reason IS NOT NULL"""



def _alerts_sql(interval: int, threshold: int) -> str:
    return _ALERTS.replace("{interval}", str(interval)).replace("{threshold}", str(threshold))


DISCONNECT_ALERTS_KAFKA_SQL = _alerts_sql(7, 5) + _ALERT_ROWS
DISCONNECT_ALERTS_FAST_SQL = _alerts_sql(5, 3) + _ALERT_ROWS
DISCONNECT_ALERTS_REDIS_SQL = _alerts_sql(5, 3) + """
SELECT oid, arg_max(slot, slot) AS slot, arg_max(reason, slot) AS reason, arg_max(t, slot) AS t,
       arg_max(CAST(json_merge_patch(src, """ + _MARKERS.format(t="t") + """) AS VARCHAR), slot) AS payload
FROM alerts WHERE reason IS NOT NULL GROUP BY oid"""

DEVICE_LIVENESS_STREAM_SQL = _alerts_sql(5, 3) + "SELECT oid, slot, reason, t FROM alerts WHERE reason IS NOT NULL"

DEVICE_OUTAGE_REPORT_SQL = _FEED_CTE + """,
s AS (SELECT oid, t // 5 AS slot, min(t) AS lo, max(t) AS hi FROM rd GROUP BY 1, 2),
n AS (SELECT oid, slot, hi, lead(slot) OVER w AS next_slot, lead(lo) OVER w AS next_t
      FROM s WINDOW w AS (PARTITION BY oid ORDER BY slot))
SELECT oid, hi AS down_t, next_t AS up_t, next_t - hi AS seconds FROM n
WHERE next_slot > slot + 1 OR (next_slot IS NULL AND slot < (SELECT max(slot) FROM s))"""

FEED_LANDING_LEDGER_SQL = _FEED_CTE + """
SELECT topic, kafka_partition, min(kafka_offset), max(kafka_offset) + 1,
       count(*) FILTER (oid IS NOT NULL AND clock IS NOT NULL), count(*) FILTER (msg_value IS NULL),
       count(*) FILTER (msg_value IS NOT NULL AND payload IS NULL),
       count(*) FILTER (payload IS NOT NULL AND obj IS NULL), count(*) FILTER (obj IS NOT NULL AND oid IS NULL),
       count(*) FILTER (oid IS NOT NULL AND clock IS NULL), max(kafka_offset) + 1 - min(kafka_offset) - count(*)
FROM r GROUP BY ALL"""
