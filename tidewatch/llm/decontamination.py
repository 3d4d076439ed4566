"""Search for benchmark items inside documents by sized MinHash sketches.

A short item lies in a document if most of its word shingles do. The least hashes of a document's
own set say nothing about that, as the document is so much longer; the item's do. So each item has a
sketch of the length that its size calls for: of an item with q shingles, of which at least t must be
found, the q - t + 1 least hashes can't all be missing.
Whatever shares no hash with a sketch is no match, and documents need only shingles under the largest
hash of any sketch. Candidates are then verified by their exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stage_table

#: Sketch rows that are sent to all tasks; a longer table is joined by a shuffle.
BROADCAST_ROWS = 500_000


def text_key() -> Column:
    """Tells documents apart also where a ``doc_id`` is repeated or null."""
    return F.xxhash64("doc_id", "text")


def shingles(text: Column, size: int) -> Column:
    """Hashes of ``size``-word shingles; words are lower-case runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def join(h: Column) -> Column:
        count = F.greatest(F.size(h) - (size - 1), F.lit(0))
        out = F.slice(h, 1, count)
        for k in range(1, size):
            out = F.zip_with(out, F.slice(h, k + 1, count), lambda x, y: F.xxhash64(x, y))
        return out

    return F.transform(F.array(hashes), join)[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Documents that contain at least ``percent`` of a benchmark item's ``size``-word shingles.

    Returns ``doc_id, item_id, shared, item_shingles`` and ``text_key``, one row for each pair of a
    text and an item. Case and punctuation don't count. Items and texts of fewer than ``size`` words
    and null texts match nothing. Repeated rows give one result. Other columns are ignored.
    """
    items = (benchmark.select("item_id", F.array_distinct(shingles(F.col("text"), size)).alias("all"))
             .where(F.size("all") > 0).withColumn("n", F.size("all"))
             .withColumn("needed", F.ceil(F.col("n") * percent / F.lit(100)).cast("int")))
    items = stage_table(items, "leaks")
    sketches = stage_table(items.select(
        "item_id", F.explode(F.slice(F.sort_array("all"), 1, F.col("n") - F.col("needed") + 1)).alias("hash")), "leaks")
    rows, limit = sketches.agg(F.count("*"), F.max("hash")).first()
    if rows <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    texts = documents.select("doc_id", "text", text_key().alias("text_key"))
    found = texts.select("doc_id", "text_key", F.explode(F.filter(
        shingles(F.col("text"), size), lambda h: h <= F.lit(limit if limit is not None else -2**63))).alias("hash"))
    candidates = stage_table(found.join(sketches, "hash").select("text_key", "item_id").distinct(), "leaks")
    whole = texts.join(candidates, "text_key").select(
        "doc_id", "text_key", "item_id", F.array_distinct(shingles(F.col("text"), size)).alias("own"))
    shared = F.size(F.array_intersect("own", "all"))
    return (whole.join(items, "item_id").withColumn("shared", shared).where("shared >= needed")
            .select("doc_id", "item_id", "shared", F.col("n").alias("item_shingles"), "text_key").distinct())


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay."""
    leaks = stage_table(find_leaks(documents, benchmark).select("text_key").distinct(), "leaks")
    return documents.join(leaks, text_key() == leaks["text_key"], "left_anti")


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Every document that has an item of ``benchmark`` in it, with the item."""
    return find_leaks(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
                      ).drop("text_key")
