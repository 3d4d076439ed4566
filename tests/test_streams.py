"""Streaming forms equal the table forms: the disconnect detector and table replays."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.operators import liveness as L
from tidewatch.operators.readings import FEED_SCHEMA, readings
from tidewatch.session import staged_table
from tidewatch.sources.merged import MergedTable
from tidewatch.streaming import totals
from tidewatch.streaming.feed import MessageLog
from tidewatch.streaming.liveness import keep_slots, kept_slots, publish_alerts, standing_alerts
from tidewatch.streaming.runner import run_to_end

BASE = datetime(2024, 3, 10, 0, 0, 0, tzinfo=timezone.utc)


def _row(off, second, oid, landed_delay=0.2, partition=0):
    stamp = BASE + timedelta(seconds=second)
    clock = stamp.strftime("%H:%M:%S:") + f"{stamp.microsecond:06d}"
    # Invented reading; the apostrophe checks that text passes through unchanged.
    body = {"oid": oid, "value": 1.5, "collect_time": clock, "attr_name": "it's"}
    return ("plant", partition, off, stamp + timedelta(seconds=landed_delay), None,
            bytearray(json.dumps(body).encode()))


def _alerts(df):
    return sorted((r.oid, r.slot, r.reason, r.t, json.loads(r.payload)["attr_name"]) for r in df.collect())


def test_alerts_are_the_same_in_any_order_and_over_a_restart(spark):
    # Two invented devices, one with gaps; files come in mixed order of time, one for each batch.
    rows = [_row(i, s, "1000001") for i, s in enumerate([1, 3, 8, 14, 26, 27, 60])]
    rows += [_row(100 + i, s, "1000002", partition=1) for i, s in enumerate(range(0, 90, 2))]
    rows.append(("plant", 1, 999, BASE, None, bytearray(b"not json")))
    source, folder = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="slots-")
    shuffled = sorted(rows, key=lambda r: (r[2] * 7 % 4, r[2]))
    for wave in (shuffled[:20], shuffled[20:40] + shuffled[:5], shuffled[40:]):  # copies come again
        spark.createDataFrame(wave, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(keep_slots(stream, folder, 5))
    want = _alerts(L.disconnect_alerts(readings(spark.createDataFrame(rows, FEED_SCHEMA)), 5, 3))
    alerts = L.disconnect_alerts(kept_slots(spark, folder), 5, 3)
    assert _alerts(alerts) == want and {a[2] for a in want} == {"appeared", "gap", "silent"}
    assert spark.read.parquet(f"{folder}/rejects").count() == 1
    # Before its last reading came, a device seemed silent; that alert is withdrawn.
    path, early = f"{folder}/alerts", L.disconnect_alerts(kept_slots(spark, folder).where("t % 60 <> 8"), 5, 3)
    assert _alerts(publish_alerts(early, path)) == _alerts(early) != want
    assert 0 < publish_alerts(alerts, path).count() < len(want)
    for _ in range(2):  # publishing again adds nothing
        assert publish_alerts(alerts, path).count() == 0
        assert _alerts(standing_alerts(spark, path)) == want


def test_running_figures_count_each_message_once(spark):
    # Invented messages of three devices in files that overlap, repeat and come late; some can't be read.
    rows = [_row(k, k % 50, str(k % 3), partition=k % 2) for k in range(120)]
    rows[7] = (*rows[7][:5], None)
    source, folder = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="totals-")
    files = [rows[40:60], rows[50:90], rows[:45], rows[40:60], *(rows[k:k + 8] for k in range(80, 120, 8))]
    for wave in (files[:5], files[5:]):  # the second run goes on where the first stopped
        for part in wave:
            spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(totals.keep_totals(stream, folder))
    counts = {r.oid: r.n for r in totals.device_counts(folder).read(spark).collect()}
    assert counts == {"0": 40, "1": 39, "2": 40}
    assert tuple(totals.value_sums(folder).read(spark).first()) == (1.5 * 119, 119)
    audit = MessageLog(folder).audit.read(spark).collect()
    covered = [(r.kafka_partition, k) for r in audit for a, b in r.ranges for k in range(a, b)]
    assert sorted(covered) == sorted((k % 2, k) for k in range(120)) and sum(r.messages for r in audit) == 120
    assert len({(r.batch, r.kafka_partition) for r in audit}) == len(audit)


def test_new_messages_are_found_by_their_offsets_alone(spark):
    # Invented messages, some of them several times in a batch or known from the batch before.
    log = MessageLog(tempfile.mkdtemp(prefix="log-"))
    rows = [_row(k, k, "1", partition=k % 2) for k in range(60)]
    for batch, part, want in ((0, rows[:30] + rows[5:9] * 2, range(30)), (1, rows[20:] + rows[40:50], range(30, 60))):
        new = log.new(spark.createDataFrame(part, FEED_SCHEMA), batch)
        assert not new.is_cached  # texts aren't kept in memory, whatever the size of a batch
        assert sorted(tuple(r) for r in new.select("kafka_offset", "msg_value").collect()) == [
            (k, rows[k][5]) for k in want]


def test_a_decoded_batch_is_a_table_only_while_it_is_used(spark):
    with staged_table(spark.range(10), "decoded_batch") as rows:
        files = [f.removeprefix("file://") for f in rows.inputFiles()]
        assert rows.count() == 10 and all(os.path.exists(f) for f in files)
    assert files and not any(os.path.exists(f) for f in files)


def test_a_merged_table_is_the_same_after_a_replay_and_keeps_few_files(spark):
    table = MergedTable(f"{tempfile.mkdtemp(prefix='merged-')}/t", "k long, n long",
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=3)
    for batch in (0, 1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9):  # some run twice
        table.add(spark.createDataFrame([(batch % 2, 1)], "k long, n long"), batch)
        got = {r.k: r.n for r in table.read(spark).collect()}
        assert sum(got.values()) == batch + 1
        assert sum(r.n for r in table.read(spark, batch).collect()) == batch
    assert len(spark.read.parquet(table.path).inputFiles()) <= 6


def test_stream_table_reads_a_table_folder(spark, small_dir):
    from tidewatch.sources.tables import stream_table
    folder = tempfile.mkdtemp(prefix="tables-")
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{folder}/text_lines.parquet")
    stream = stream_table(spark, folder, "text_lines", lines.schema)
    q = stream.writeStream.format("memory").queryName("lines_copy").trigger(
        availableNow=True).start()
    q.awaitTermination()
    assert spark.table("lines_copy").count() == lines.count()
