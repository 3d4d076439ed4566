"""Removal of long byte strings that occur more than once in a corpus.

Works like the construction of a suffix array by bucket-pointer refinement, on the positions that
can matter. Every ``length``-byte window is filed under one ``GRAM``-byte string in it, the one
with the least hash, so equal windows are filed under equal strings at equal distances. A run is a
row of neighbouring windows filed under one string.

1. The initial buckets are those strings. A bucket of one run holds no repeat and is done.
2. A bucket is refined by the identifiers of its runs' whole bytes. If they agree, all windows
   repeat. Where they differ, runs are cut into shorter ones, whose common bytes are the next
   buckets, down to runs of one window.

Identifiers are hashes and not ranks, so no task needs the order of all positions, and those of
the parts of a text at later offsets all come from one running sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.hashing import RangeHasher, mix
from tidewatch.session import stage_table

GRAM = 32
#: Windows in a run, after the first cut and the last.
CUTS = (16, 1)
_BLOCK = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "row_id long, first long, windows int, under int, bucket long, stretch long"


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def _runs(data: bytes, length: int) -> list[np.ndarray]:
    """Of each run: first window, windows, distance of its string, bucket and stretch."""
    raw, out = np.frombuffer(data, np.uint8), []
    for at in range(0, max(0, len(raw) - length + 1), _BLOCK):
        hashes = RangeHasher(raw[at:at + _BLOCK + length - 1])
        grams = mix(hashes.grams(GRAM))
        place = np.arange(len(grams), dtype=np.uint64)
        low = np.uint64((1 << 21) - 1)
        least = _running_min((grams & ~low) | place, length - GRAM + 1) & low
        first = np.flatnonzero(np.diff(least, prepend=least[0] + np.uint64(1)))
        count = np.diff(first, append=len(least))
        string = least[first].astype(np.int64)
        whole = hashes.ranges(first, first + count + length - 1)
        shape = ((string - first) * length * 4 + count).astype(np.uint64)
        out.append((first + at, count, string - first, grams[string], mix(whole * _FACTOR + mix(shape))))
    if not out:  # of the same types: a mixture would turn hashes into floats
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    return [np.concatenate(x) for x in zip(*out)]


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that little is unpacked at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _file_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _few_rows(batches):
            found = [_runs((t.as_py() or "").encode(), length) for t in rows.column(1)]
            first, count, under, bucket, stretch = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch(
                [pa.array(np.repeat(rows.column(0).to_numpy(), [len(f[0]) for f in found])),
                 pa.array(first.astype(np.int64)), pa.array(count.astype(np.int32)),
                 pa.array(under.astype(np.int32)), pa.array(bucket.view(np.int64)),
                 pa.array(stretch.view(np.int64))],
                names=["row_id", "first", "windows", "under", "bucket", "stretch"])
    return run


def _cut_runs(length: int, width: int):
    """Cuts runs at every ``width`` windows, counted from the string that they are filed under.

    The bytes that all windows between two cuts share are the new bucket; they lie within the run
    also where it begins or ends between the cuts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            for row_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                raw, out = np.frombuffer(text.encode(), np.uint8), []
                for r in runs:
                    hashes = RangeHasher(raw[r["first"]:r["first"] + r["windows"] + length - 1])
                    cut = np.arange(r["under"] % width - width, r["windows"], width)
                    at = np.maximum(cut, 0)
                    count = np.diff(at, append=r["windows"])
                    cut, at, count = cut[count > 0], at[count > 0], count[count > 0]
                    core = mix(hashes.ranges(cut + width - 1, cut + length))
                    whole = mix(hashes.ranges(at, at + count + length - 1) * _FACTOR
                                + ((at - cut) * width + count).astype(np.uint64))
                    same = np.ones(len(at), np.int64)
                    out.append((same * r["stretch"], at, same * r["copies"], at + r["first"], count,
                                r["under"] - at, core.view(np.int64), whole.view(np.int64)))
                parent, at, copies, first, count, under, core, whole = map(np.concatenate, zip(*out))
                yield pa.record_batch(
                    [pa.array(parent), pa.array(at), pa.array(copies),
                     pa.array(np.full(len(at), row_id)), pa.array(first), pa.array(count.astype(np.int32)),
                     pa.array(under.astype(np.int32)), pa.array(core), pa.array(whole)],
                    names=["parent", "at", "copies", "row_id", "first", "windows", "under", "bucket",
                           "stretch"])
    return run


def _shared(runs: DataFrame, copies: str = "copies") -> DataFrame:
    """The runs in buckets of two and more; ``mixed`` tells whether the bucket's bytes differ.

    The buckets are written first: a join with a grouping of its own couldn't split a bucket that
    very many runs share over several tasks.
    """
    buckets = stage_table(runs.groupBy("bucket").agg(
        F.sum(F.expr(copies)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
        .where("n > 1").drop("n"), "repeats")
    return runs.join(buckets, "bucket")


def _to_cut(found: DataFrame) -> DataFrame:
    """One of each different run in mixed buckets, by the text that has it."""
    runs = found.where("mixed").groupBy("stretch").agg(
        F.min(F.struct("row_id", "first", "windows", "under")).alias("r"), F.sum("copies").alias("copies"))
    return runs.groupBy("r.row_id").agg(F.collect_list(
        F.struct("stretch", "copies", "r.first", "r.windows", "r.under")).alias("runs"))


def _repeated(found: DataFrame, to_cut: DataFrame, texts: DataFrame, length: int, cuts: tuple[int, ...]) -> DataFrame:
    """``(parent, at, windows)``: the repeated windows of the runs in shared buckets.

    ``to_cut`` has the texts and runs of ``found`` that are refined further.
    """
    parts = to_cut.select("row_id", "text", "runs").mapInArrow(
        _cut_runs(length, cuts[0]), "parent long, at long, copies long, " + _RUNS)
    if cuts[1:]:
        finer = stage_table(_shared(stage_table(parts, "repeats")), "repeats")
        inner = _repeated(finer, texts.join(_to_cut(finer), "row_id"), texts, length, cuts[1:])
    else:  # single windows: those of a bucket are equal
        single = stage_table(parts.select("parent", "at", "windows", "copies", "bucket"), "repeats")
        twice = stage_table(single.groupBy("bucket").agg(F.sum("copies").alias("n")).where("n > 1")
                            .select("bucket"), "repeats")
        inner = single.join(twice, "bucket").select("parent", "at", "windows")
    inner = inner.select(F.col("parent").alias("stretch"), F.col("at").alias("later"),
                         F.col("windows").alias("part"))
    return (found.where("NOT mixed").select("parent", "at", "windows")
            .union(found.where("mixed").join(inner, "stretch")
                   .select("parent", F.col("at") + F.col("later"), F.col("part"))))


def _merged(codes: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The byte ranges that rows of repeated windows cover, where they overlap or touch as one."""
    at, windows = np.divmod(np.sort(codes), length)
    end = np.maximum.accumulate(at + windows + length - 1)
    new = np.flatnonzero(at[1:] > end[:-1]) + 1
    return list(zip(at[np.append(0, new)].tolist(), end[np.append(new, len(at)) - 1].tolist())) if len(at) else []


def _cut_out(length: int, keep_bytes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            out = []
            for doc_id, text, codes in zip(*batch.columns):
                data, end = text.as_py().encode(), 0
                spans = _merged(codes.values.to_numpy(), length) if codes.is_valid else []
                kept = []
                for start, stop in spans:
                    kept.append(data[end:start])
                    end = stop
                rest = b"".join([*kept, data[end:]])
                out.append((doc_id.as_py(), len(data), len(data) - len(rest), len(spans),
                            hashlib.sha256(rest).hexdigest(), rest if keep_bytes else None))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.string(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def remove_repeats(documents: DataFrame, length: int = 200, keep_bytes: bool = True) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts elsewhere.

    Texts are taken as UTF-8 (null: empty); a string lies within one document, overlapping ones
    count, and all are judged on the input. Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept``, the remaining bytes, which may begin or end within
    a character (null: nothing repeats, the text stays as it is; or ``keep_bytes`` is false).
    Repeated rows are copies of each other, so all their long strings go. Texts under ``length``
    bytes stay as they are, an empty table gives an empty result, and other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_id"),
                            F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    runs = stage_table(rows.select("row_id", "text").mapInArrow(_file_windows(length), _RUNS), "repeats")
    found = stage_table(_shared(runs, "1L").selectExpr("row_id AS parent", "first AS at", "1L AS copies", "*"),
                        "repeats")
    marked = (found.select("row_id").distinct().join(_to_cut(found), "row_id", "left")
              .withColumn("marked", F.lit(True)))
    texts = stage_table(rows.join(marked, "row_id", "left").select(
        "row_id", "doc_id", "marked", "runs", F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(F.col("marked").isNull(), F.sha2(F.col("text").cast("binary"), 256)).alias("sha256"),
        F.when(F.col("marked"), F.col("text")).alias("text")), "repeats")
    # A row that is there twice is cut twice, which can't mislead: all its windows do repeat.
    spans = (_repeated(found, texts.where("runs IS NOT NULL"), texts.where("marked").select("row_id", "text"),
                       length, CUTS).groupBy(F.col("parent").alias("row_id"))
             .agg(F.collect_list(F.col("at") * length + F.col("windows")).alias("covered")))
    changed = (texts.where("marked").select("row_id", "doc_id", "text").join(spans, "row_id", "left")
               .select("doc_id", "text", "covered"))
    kept = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return (texts.where("marked IS NULL")
            .select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"),
                    F.lit(0).cast("long").alias("n_spans"), F.col("sha256").alias("kept_sha256"),
                    F.lit(None).cast("binary").alias("kept"))
            .union(changed.mapInArrow(_cut_out(length, keep_bytes), kept)))


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """What is cut from and left of every row of ``documents``."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_bytes=False).drop("kept")
