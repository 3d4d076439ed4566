"""Scored-history jobs against their DuckDB statements, plus store and edge cases."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows, spark_rows
from tidewatch.plans import history as H
from tidewatch.session import checkpoint_root
from tidewatch.sources.history import HistoryStore

CASES = [
    (H.history_latest_scores, H.HISTORY_LATEST_SCORES_SQL),
    (H.history_window_scan, H.HISTORY_WINDOW_SCAN_SQL),
    (H.history_window_count, H.HISTORY_WINDOW_COUNT_SQL),
    (H.history_top_reading, H.HISTORY_TOP_READING_SQL),
    (H.history_top_k, H.HISTORY_TOP_K_SQL),
    (H.history_value_oid_filter, H.HISTORY_VALUE_OID_FILTER_SQL),
    (H.history_exists_filter, H.HISTORY_EXISTS_FILTER_SQL),
    (H.history_rows_at_max, H.HISTORY_ROWS_AT_MAX_SQL),
    (H.history_window_summary, H.HISTORY_WINDOW_SUMMARY_SQL),
    (H.history_max_by_group, H.HISTORY_MAX_BY_GROUP_SQL),
    (H.history_derived_filter, H.HISTORY_DERIVED_FILTER_SQL),
    (H.history_value_between, H.HISTORY_VALUE_BETWEEN_SQL),
    (H.history_parquet_export, H.HISTORY_PARQUET_EXPORT_SQL),
    (H.evolving_parquet_merge, H.EVOLVING_PARQUET_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    same_rows(spark_rows(job(spark, tables)), duck(tables, sql))


def _log(spark, rows):
    return spark.createDataFrame(rows, "write_seq long, member string, score double")


def _store(spark, buckets=4):
    return HistoryStore(f"{checkpoint_root(spark)}/store-{uuid.uuid4().hex}", buckets)


def _state(spark, store):
    return sorted(spark_rows(store.state(spark).select("member", "score", "last_seq", "writes")))


def test_each_write_counts_once_in_any_order_of_batches(spark):
    # Invented writes, some of them to the same members; write numbers lie in several blocks.
    rows = [(k * 9_000, f"m{k * k % 7}", float(k)) for k in range(20)]
    batches = [rows[8:14], rows[10:], rows[8:14], rows[:9], rows[3:5] * 2]  # overlapping, repeated and late
    store = _store(spark)
    changed = [store.apply(spark, _log(spark, batch)) for batch in batches]
    assert changed == [True, True, False, True, False]
    want = {}
    for seq, member, score in rows:
        want[member] = (score, seq, want.get(member, (0, 0, 0))[2] + 1)
    assert _state(spark, store) == sorted((m, *w) for m, w in want.items())


def test_only_touched_buckets_are_rewritten(spark):
    store = _store(spark, 16)
    store.apply(spark, _log(spark, [(k, f"m{k}", 1.0) for k in range(60)]))
    before = set(store.state(spark).inputFiles())
    store.apply(spark, _log(spark, [(100, "m5", 2.0)]))
    assert len(before - set(store.state(spark).inputFiles())) == 1


def test_a_window_reads_only_its_days(spark):
    store, day = _store(spark, 1), 86_400
    store.apply(spark, _log(spark, [(k, f"m{k}", k * day + 5.0) for k in range(6)]))
    store.apply(spark, _log(spark, [(9, "m2", 4 * day + 6.0)]))  # moves to another day
    found = store.scan(spark, 2 * day, 4 * day + 5)
    assert sorted(r.member for r in found.collect()) == ["m3", "m4"]  # both bounds count
    files = found.select("*", "_metadata.file_path").select("file_path").distinct().collect()
    assert sorted(r[0].split("day=")[1][:10] for r in files) == ["1970-01-04", "1970-01-05"]
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()


def test_an_export_replaces_the_earlier_one(spark):
    store, path = _store(spark), f"{checkpoint_root(spark)}/export-{uuid.uuid4().hex}"
    for k in range(2):
        store.apply(spark, _log(spark, [(k, f'{{"name":"n{k}"}}', k * 86_400.0), (k + 5, "no json", 1.0)]))
        got = sorted(tuple(r)[:4] for r in H.export_state(store.state(spark), path).collect())
    assert got == [('{"name":"n0"}', 0.0, "1970-01-01", "n0"), ('{"name":"n1"}', 86_400.0, "1970-01-02", "n1")]


def test_jobs_read_only_new_files_and_notice_changed_ones(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    write = lambda rows, name, mode="errorifexists": _log(spark, rows).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}")
    scores = lambda: sorted(tuple(r) for r in H.history_latest_scores(spark, folder).collect())
    write([(1, "a", 1.0), (2, "b", 2.0)], "history_log.parquet")
    assert scores() == scores() == [("a", 1.0, 1), ("b", 2.0, 1)]
    write([(2, "b", 2.0), (3, "a", 3.0)], "history_log.parquet", "append")
    assert scores() == [("a", 3.0, 2), ("b", 2.0, 1)]
    write([(1, "c", 1.0)], "history_log.parquet", "overwrite")
    assert scores() == [("c", 1.0, 1)]


def test_summary_of_empty_window(spark, small_dir):
    out = H.history_window_summary(spark, small_dir, start=0, end=1).collect()
    assert [tuple(r) for r in out] == [(0, None, None, None)]


def test_value_between_writer_delivers_all_rows(spark, small_dir):
    out = H.history_value_between(spark, small_dir)
    assert out.count() == out.select(F.col("write_seq")).distinct().count()
