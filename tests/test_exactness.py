"""Cases in which rounding, trailing text or late files once changed a result."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.alerts import alert_payload
from tidewatch.functions.json import json_string, with_json_fields
from tidewatch.functions.shares import pct_half_up
from tidewatch.functions.time import is_clock_text
from tidewatch.operators.readings import FEED_SCHEMA, OFFSET_KEY
from tidewatch.plans.accounts import parse_accounts
from tidewatch.sources.tables import read_table
from tidewatch.streaming.feed import REJECTS, land_decoded, landed_readings
from tidewatch.streaming.runner import run_to_end


@pytest.mark.parametrize("n,total", [(173187213, 175690807), (1, 800), (10**12 + 7, 3 * 10**12), (0, 5)])
def test_percentages_are_exact_for_large_counts(spark, n, total):
    got = spark.range(1).select(pct_half_up(F.lit(n), F.lit(total))).first()[0]
    assert got == (2 * 10_000 * n + total) // (2 * total) / 100


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":[1]} ', True), ('{"a":1} trailing', False), ('{"a":1}}', False),
    ('{"a":1}] x', False), ('{"a":1},{"b":2}', False), ('{"a":"}]"}', True), ("[1]", False), ("", False), ("null", False),
    ("{'a':1}", False), ('{"a":1,"a":2}', True), ('{"a":1,}', False)])
def test_only_a_single_json_object_counts(spark, text, valid):
    row = with_json_fields(spark.createDataFrame([(text,)], "t string"), "t", ["a"]).first()
    assert (row["_obj"] is not None) is valid


def test_the_last_of_a_repeated_key_counts(spark):
    texts = ['{"oid":"1","oid":"2"}', '{"oid":"1","oid":2}', '{"oid":{"a":1,"a":2}}']
    rows = with_json_fields(spark.createDataFrame([(t,) for t in texts], "t string"), "t", ["oid"])
    assert [r[0] for r in rows.select(json_string(F.col("_obj.oid"))).collect()] == ["2", None, None]
    payload = spark.range(1).select(alert_payload(F.lit('{"x":1,"oid":"1","x":"2"}'), F.lit(0)))
    assert json.loads(payload.first()[0]) == {
        "x": "2", "oid": "1", "collect_time": "1970-01-01 00:00:00", "warning_state": "event", "warning_name": "断线"}


def test_a_clock_text_has_no_line_break(spark):
    rows = spark.createDataFrame([("01:02:03:000004",), ("01:02:03:000004\n",)], "t string")
    assert [r[0] for r in rows.select(is_clock_text(F.col("t"))).collect()] == [True, False]


def test_rejected_accounts_carry_no_password(spark):
    # An invented account line with one field too few, which ends in the password.
    line = "a@b.example----user----name----id----hunter2"
    _, rejects = parse_accounts(spark.createDataFrame([(1, line)], "line_no long, line string"))
    assert "hunter2" not in str(rejects.collect()) and rejects.count() == 1


def test_messages_land_once_in_any_order_and_over_a_restart(spark, odd_dir):
    feed = read_table(spark, odd_dir, "device_feed")
    folder = tempfile.mkdtemp(prefix="landing-")
    source = os.path.join(folder, "in")
    parts = feed.withColumn("part", F.pmod(F.xxhash64("kafka_ts", F.lit(3)), F.lit(4)))
    for wave in ((0, 1), (2, 3, 0)):  # the second run gets new files and copies of old ones
        for part in wave:
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(land_decoded(stream, folder))
    rejects = spark.read.schema(REJECTS).parquet(f"{folder}/rejects")
    landed = landed_readings(spark, folder).select(*OFFSET_KEY).union(rejects.select(*OFFSET_KEY))
    assert landed.count() == landed.select(*OFFSET_KEY).distinct().count()
    assert landed.count() == feed.select(*OFFSET_KEY).distinct().count()
