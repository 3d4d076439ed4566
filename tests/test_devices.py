"""Device-feed jobs against their DuckDB statements, plus the worked liveness case."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from conftest import duck, same_rows, spark_rows
from tidewatch.operators import liveness as L
from tidewatch.operators.readings import message_fields, readings
from tidewatch.plans import devices as D

CASES = [
    (D.decode_device_readings, D.DECODE_DEVICE_READINGS_SQL, None),
    (D.reading_event_time, D.READING_EVENT_TIME_SQL, None),
    (D.alert_payloads, D.ALERT_PAYLOADS_SQL, 5),
    (D.kafka_utf8_decode, D.KAFKA_UTF8_DECODE_SQL, None),
    (D.kafka_message_counts, D.KAFKA_MESSAGE_COUNTS_SQL, None),
    (D.payload_quote_replace, D.PAYLOAD_QUOTE_REPLACE_SQL, None),
    (D.kafka_offset_audit, D.KAFKA_OFFSET_AUDIT_SQL, None),
    (D.running_count_by_device, D.RUNNING_COUNT_BY_DEVICE_SQL, None),
    (D.running_value_stats, D.RUNNING_VALUE_STATS_SQL, None),
    (D.device_latest_readings, D.DEVICE_LATEST_READINGS_SQL, None),
    (D.device_slot_latest, D.DEVICE_SLOT_LATEST_SQL, None),
    (D.device_gap_alerts, D.DEVICE_GAP_ALERTS_SQL, None),
    (D.device_silence_alerts, D.DEVICE_SILENCE_ALERTS_SQL, None),
    (D.device_appearance_alerts, D.DEVICE_APPEARANCE_ALERTS_SQL, None),
    (D.device_liveness_status, D.DEVICE_LIVENESS_STATUS_SQL, None),
    (D.device_liveness_stream, D.DEVICE_LIVENESS_STREAM_SQL, None),
    (D.device_outage_report, D.DEVICE_OUTAGE_REPORT_SQL, None),
    (D.feed_landing_ledger, D.FEED_LANDING_LEDGER_SQL, None),
    (D.disconnect_alerts_kafka, D.DISCONNECT_ALERTS_KAFKA_SQL, 4),
    (D.disconnect_alerts_fast, D.DISCONNECT_ALERTS_FAST_SQL, 4),
    (D.disconnect_alerts_redis, D.DISCONNECT_ALERTS_REDIS_SQL, 4),
]


def _canon(value):
    """JSON compared parsed: numbers by value (so 19, 19.0 and -0.0, 0.0 agree)."""
    if isinstance(value, dict):
        return {k: _canon(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canon(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value) + 0.0
    return value


def parsed(rows, json_col):
    if json_col is None:
        return rows
    out = []
    for r in rows:
        r = list(r)
        r[json_col] = json.dumps(_canon(json.loads(r[json_col])), sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("job,sql,json_col", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, json_col, which):
    tables = request.getfixturevalue(which)
    same_rows(parsed(spark_rows(job(spark, tables)), json_col),
              parsed(duck(tables, sql), json_col))


def _feed(spark, messages):
    rows = []
    for off, (landed, value) in enumerate(messages):
        rows.append(("t", 0, 100 + off, landed, None,
                     None if value is None else bytearray(value)))
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                       "kafka_ts timestamp, msg_key binary, msg_value binary")


def _reading(clock: str, oid: str = "1000001") -> bytes:
    return json.dumps({"oid": oid, "value": 1.0, "collect_time": clock}).encode()


def test_worked_liveness_case(spark):
    # Invented readings of one device at seconds 1, 3, 8, 14 and 26 after midnight, plus a
    # second device reporting in slot 5 so that the data ends there.
    base = datetime(2024, 3, 10, 0, 0, 0, tzinfo=timezone.utc)
    msgs = [(base.replace(second=s), _reading(f"00:00:{s:02d}:000000")) for s in (1, 3, 8, 14, 26)]
    rows = readings(_feed(spark, msgs))
    act = L.slot_activity(rows, 5)
    day = int(base.timestamp()) // 5
    alerts = {(r.slot - day, r.reason, r.t - int(base.timestamp()))
              for r in L.disconnect_alerts(rows, 5, 5).collect()}
    assert alerts == {(0, "appeared", 3), (2, "gap", 14), (3, "silent", 14), (5, "appeared", 26)}
    status = {r.slot - day: r.status for r in L.liveness_status(act, 5).collect()}
    assert status == {0: "timed_out", 1: "fine", 2: "timed_out", 3: "timed_out",
                      4: "timed_out", 5: "timed_out"}


def test_midnight_and_bad_messages(spark):
    # Invented messages: a reading stamped before midnight that lands after it, a reading with
    # a dotted fraction, a numeric oid, invalid UTF-8 and a tombstone.
    landed = datetime(2024, 3, 10, 0, 0, 2, tzinfo=timezone.utc)
    msgs = [(landed, _reading("23:59:59:500000")),
            (landed, b'{"oid":"1","collect_time":"00:00:01.000000"}'),
            (landed, b'{"oid":1,"collect_time":"00:00:01:000000"}'),
            (landed, b'\xff\xfe{"oid":"1"}'),
            (landed, None)]
    fields = message_fields(_feed(spark, msgs)).collect()
    got, bad = [r for r in fields if r.reason is None], [r for r in fields if r.reason]
    assert len(got) == 1 and got[0].t == int(datetime(2024, 3, 9, 23, 59, 59,
                                                        tzinfo=timezone.utc).timestamp())
    reasons = sorted(r.reason for r in bad)
    assert reasons == ["collect_time not HH:MM:SS:ffffff", "invalid UTF-8", "null value",
                       "oid missing, empty or not a string"]
