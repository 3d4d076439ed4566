"""Self-join of documents on the Jaccard similarity of their word shingles.

The join looks sets up in index lists and uses relations between sets to skip work:

- Equal sets are one set: its documents take over each other's links.
- Lists are keyed by the joint minimum hashes of ``ROWS`` hash functions, ``BANDS`` times over.
  A pair at similarity 0.75 shares 14 lists on average, and none with a probability of 6e-8; a
  passage that many documents share doesn't bring them together, as it would in lists of single
  shingles.
- Each list has its members' set sizes; members whose sizes rule a link out are skipped.
- The answer of a list's first set is computed exactly and handed on: sets linked with it belong
  together without a further comparison. Only pairs of a list that are still in different
  components are compared, and of those only the ones that the distances to a common set, being
  a metric, and parity sketches leave open. A sketch has a bit for each group of shingles, set if
  the set has an odd number of them. Where two sketches differ the sets do too, so sets whose
  sketches differ in more places than linked sets can are no link, and that is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.hashing import mix, shingle_set, word_hashes
from tidewatch.session import stage_table

BANDS, ROWS = 44, 4
#: 64-bit words of a parity sketch.
SKETCH = 16
_SEEDS = mix(np.arange(1000, 1000 + 2 * BANDS * ROWS, dtype=np.uint64))
_FLIP = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32)[:, None]
_TIMES = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The list keys of a set, one for each band."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        part = (short[None, at:at + 4096] ^ _FLIP) * _TIMES
        part ^= part >> np.uint32(15)
        np.minimum(least, part.min(axis=1), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each group of shingles, whether the set has an odd number of them."""
    groups = (shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64)
    odd = np.bincount(groups, minlength=64 * SKETCH).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, keys, sketches = [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(word_hashes(text.as_py()), size)
                counts.append(len(found))
                first.append(found.sum(dtype=np.uint64))
                second.append(mix(found).sum(dtype=np.uint64))
                keys.append(band_keys(found) if len(found) else None)
                sketches.append(parity_sketch(found))
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "keys", "sketch"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(t.as_py()), size).view(np.int64) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                  names=["doc_id", "shingles"])
    return run


def _compare(pairs: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """``pairs (a, b)`` with the exact similarity of their sets."""
    pairs = stage_table(pairs, "jaccard")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stage_table(documents.join(ids, "doc_id", "left_semi")
                       .mapInArrow(_sets(size), "doc_id long, shingles array<long>"), "jaccard")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return stage_table(both.select("a", "b", shared.alias("shared"),
                                   (F.size("x") + F.size("y") - shared).alias("joint")), "jaccard")


def link_documents(documents: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Each document with the size of its shingle set and the component it is linked into.

    Two documents link when ``100 * intersection >= percent * union`` of their sets of distinct
    ``size``-word shingles (ASCII letters lower-cased); ``percent`` is 75 or more. A text of fewer
    words is one shingle; a text without words, or a null text, is linked with nothing.
    ``component_id`` is the least ``doc_id`` reachable over links. Rows that repeat a ``doc_id``
    are one document with several texts; a row without ``doc_id`` gets no component. An empty
    table gives an empty result. Other columns are ignored.
    """
    if percent < 75:
        raise ValueError("the index lists are laid out for 75 percent and more")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage_table(documents.mapInArrow(
        _signatures(size),
        "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>, sketch array<long>"), "jaccard")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = known.groupBy("sum_a", "sum_b", "n_shingles").agg(F.min("doc_id").alias("id"))
    copies = (known.select("doc_id", "sum_a", "sum_b", "n_shingles")
              .join(firsts, ["sum_a", "sum_b", "n_shingles"]).where("doc_id <> id")
              .select(F.col("doc_id").alias("u"), F.col("id").alias("v")))
    lists = (known.join(firsts.select(F.col("id").alias("doc_id"), "sum_a", "sum_b"),
                        ["doc_id", "sum_a", "sum_b"], "left_semi")
             .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"),
                     F.explode("keys").alias("key")))
    heads = lists.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
    lists = stage_table(lists.join(heads.where("head <> last"), "key")
                        .select("key", "id", "n", "head"), "jaccard")

    # Each set is compared with the head that it shares most lists with.
    shares = lists.where("id <> head").groupBy("id", "head").count()
    nearest = shares.groupBy("id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b"))
    linked = F.col("shared") * 100 >= F.col("joint") * percent
    told = _compare(nearest.select(F.col("id").alias("a"), "b"), documents, size)
    edges = stage_table(copies.union(told.where(linked).select("a", "b")), "jaccard")
    parts = connected_components(edges)

    # Pairs of a list in different components, unless sizes, distances to one set or sketches exclude them.
    apart = (told.groupBy(F.col("a").alias("id"))
             .agg(F.min("b").alias("via"), F.min(1 - F.col("shared") / F.col("joint")).alias("gap"),
                  F.count("*").alias("texts")).where("texts = 1").drop("texts"))
    members = (lists.join(parts.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("key"))
    sketches = known.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")
    members = stage_table(members.join(mixed, "key").join(apart, "id", "left").join(sketches, ["id", "n"])
                          .select("key", "id", "n", "component", "via", "gap", "sketch"), "jaccard")
    differ = " + ".join(f"bit_count(a.sketch[{k}] ^ b.sketch[{k}])" for k in range(SKETCH))
    a, b = members.alias("a"), members.alias("b")
    open_pairs = a.join(b, F.expr(
        f"a.key = b.key AND a.component < b.component AND a.n * 100 >= b.n * {percent} "
        f"AND b.n * 100 >= a.n * {percent} AND NOT coalesce(a.via = b.via AND "
        f"abs(a.gap - b.gap) > {1 - percent / 100} + 1e-9, false) "
        f"AND ({differ}) * {100 + percent} <= (a.n + b.n) * {100 - percent}"))
    more = _compare(open_pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
                    .distinct(), documents, size).where(linked)
    joined = connected_components(parts.select("node", "component").union(more.select("a", "b"))
                                  .toDF("u", "v"))
    return (signed.select("doc_id", "n_shingles")
            .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicate_components(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every row of ``documents``."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each near-duplicate component, that with the least ``doc_id``.

    Rows that repeat both id and text are one document. Rows without an id are dropped only as
    copies of each other. All columns stay.
    """
    parts = link_documents(documents)
    others = stage_table(parts.where("component_id <> doc_id").select("doc_id").distinct(), "jaccard")
    return documents.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
