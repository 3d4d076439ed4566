"""Ranked lexical search over bit-sliced Bloom signatures of documents.

The index has a row for each block of documents of similar size: a bit matrix with a column for each
document and a row (slice) for each hash position. The slices of a term, and-ed together, tell for the
whole block at once which documents may hold it. Terms are also signed for each of some steps of their
number of occurrences, so the slices bound that number as well. A signature may say yes for an absent
term, never no for one that is there: the weighted sum over an item's terms is an upper bound of a
document's score.

A search reads the index twice. First the documents of the highest bounds are scored exactly; the last
rank's score is then a threshold, and every document whose bound reaches it is scored exactly too. All
others are proven to be of lower rank. Texts are read only for documents that are scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.hashing import mix
from tidewatch.session import stage_table

#: A term is signed once for each of these that its number of occurrences reaches.
STEPS = np.array([1, 2, 3, 4, 6, 9, 16])
#: Slices that a signed term sets, and slices for each signed term of a block's largest document.
PROBES, WIDTH = 3, 16
#: Documents in a block, and bits of its matrix, at most (but for a single very long document).
BLOCK, BITS = 1024, 1 << 24
#: Terms of items that are searched for at a time, about.
TERMS_AT_ONCE = 20_000
#: Rows that are sent to all tasks; a longer table is joined by a shuffle.
BROADCAST_ROWS = 500_000

# Letters and digits in lower case, and all bytes of other characters; everything else parts terms.
_FOLD = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_INDEX = "doc_ids array<long>, lengths array<long>, width int, slices binary, terms array<binary>, held array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


def _slices(hashes: np.ndarray, steps: np.ndarray, width: int) -> np.ndarray:
    """The slices of signed terms, one row for each probe."""
    seed = mix(hashes + steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack([mix(seed + np.uint64(k)) % np.uint64(width) for k in range(PROBES)]).astype(np.int64)


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _sign(ids: list, counted: list[Counter], lengths: list[int], width: int) -> tuple:
    """An index row for a block of documents."""
    known = defaultdict(count().__next__)
    term = np.fromiter((known[t] for c in counted for t in c), np.int64, sum(map(len, counted)))
    times = np.fromiter((n for c in counted for n in c.values()), np.int64, len(term))
    doc = np.repeat(np.arange(len(counted)), [len(c) for c in counted])
    hashes, signed = _hashes(list(known)), np.searchsorted(STEPS, times, "right")
    bits = np.zeros((width, -(-len(counted) // 8) * 8), bool)
    for step in range(len(STEPS)):
        on = signed > step
        bits[_slices(hashes[term[on]], np.full(on.sum(), step), width), doc[on]] = True
    return ids, lengths, width, np.packbits(bits, axis=1).tobytes(), list(known), np.bincount(term, minlength=len(known))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = terms_of(text)
            counted = Counter(terms)
            if terms:
                signed = int(np.searchsorted(STEPS, np.fromiter(counted.values(), np.int64, len(counted)), "right").sum())
                rows.append((signed, row, counted, len(terms)))
        rows.sort(key=lambda r: -r[0])
        while rows:
            width = 1 << (WIDTH * rows[0][0] - 1).bit_length()
            size = max(1, min(BLOCK, BITS // width))
            # Much smaller documents get a block with fewer slices.
            size = next((k for k, r in enumerate(rows[:size]) if 4 * r[0] < rows[0][0]), size)
            block, rows = rows[:size], rows[size:]
            _, ids, counted, lengths = zip(*block)
            cells = _sign(list(ids), list(counted), list(lengths), width)
            yield pa.record_batch([pa.array([c], f.type) for c, f in zip(cells, _ARROW)], schema=_ARROW)


_ARROW = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int32()),
                    ("slices", pa.binary()), ("terms", pa.list_(pa.binary())), ("held", pa.list_(pa.int64()))])


def index_documents(documents: DataFrame) -> DataFrame:
    """The index of ``documents (doc_id, text)``: a row for each block.

    Beside the signatures it has each document's number of terms and, for each term, the number of the
    block's documents that hold it. Documents without terms, such as null texts, have no place in it.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stage_table(rows.mapInArrow(_index, _INDEX), "search_index")


class Queries:
    """Some items' terms with their weights, numbered for use in tasks."""

    def __init__(self, rows: list, documents: int, all_terms: int):
        """``rows`` are ``(item_id, term, df)``, ``df`` being the number of documents with the term."""
        self.documents, self.all_terms = documents, all_terms
        found = defaultdict(list)
        number: dict[bytes, int] = {}
        for item, term, df in rows:
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            if weight > 0:
                found[item].append((number.setdefault(bytes(term), len(number)), weight))
        self.ids, self.number = list(found), number
        self.terms = [np.array([t for t, _ in found[i]], np.int64) for i in self.ids]
        self.weights = [np.array([w for _, w in found[i]], np.int64) for i in self.ids]
        self.hashes = _hashes(list(number))

    def saturation(self, length: np.ndarray | int):
        """Grows with a document's length, and damps its counts."""
        return 50 + (50 * length * self.documents) // self.all_terms

    def bounds(self, width: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores of a block's documents, by item and document."""
        bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
        maybe, level = np.uint8(255), np.zeros((len(self.number), len(lengths)), np.uint8)
        for step in range(len(STEPS)):
            at = _slices(self.hashes, np.full(len(self.hashes), step), width)
            maybe = maybe & np.bitwise_and.reduce(bits[at], axis=0)
            if not maybe.any():
                break
            level += np.unpackbits(maybe, axis=1, count=len(lengths))
        most = np.minimum([[0], *([x - 1] for x in STEPS[1:]), [2**62]], lengths)
        gain = (1e9 * most / (1000.0 * most + 20.0 * self.saturation(lengths))).astype(np.float32)
        gain = gain[level, np.arange(len(lengths))]
        sums = [w.astype(np.float32) @ gain[t] for t, w in zip(self.terms, self.weights)]
        return np.stack(sums) * np.float32(1 + 1e-4)  # more than rounding can take away

    def score(self, text: bytes, items: list[int]) -> list[int]:
        """The exact scores of a document for some items."""
        terms = terms_of(text)
        damped, gain = int(20 * self.saturation(len(terms))), np.zeros(len(self.number), np.int64)
        for term, n in Counter(terms).items():
            if term in self.number:
                gain[self.number[term]] = 1_000_000_000 * n // (1000 * n + damped)
        return [int(self.weights[i] @ gain[self.terms[i]]) for i in items]


def _blocks(batches: Iterator[pa.RecordBatch], queries: Queries):
    for batch in batches:
        for ids, lengths, width, slices in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.array([-1 if i is None else i for i in ids]), np.array([i is not None for i in ids])
            yield *ids, queries.bounds(width, slices, np.array(lengths))



def _most_likely(queries: Queries, top: int):
    """For each item the documents of a task with the highest bounds, as ``(item, doc_id, bound)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.zeros((len(queries.ids), 0), np.float32)
        doc = np.zeros(bound.shape, np.int64)
        for ids, named, found in _blocks(batches, queries):
            bound = np.hstack([bound, np.where(named, found, 0)])
            doc = np.hstack([doc, np.broadcast_to(ids, found.shape)])
            if bound.shape[1] > top:
                best = np.argpartition(-bound, top - 1, axis=1)[:, :top]
                bound, doc = (np.take_along_axis(x, best, axis=1) for x in (bound, doc))
        item, at = np.nonzero(bound)
        yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(doc[item, at]), pa.array(bound[item, at])],
                              names=["item", "doc_id", "bound"])
    return run


def _not_excluded(queries: Queries, thresholds: np.ndarray):
    """All pairs of an item and a document whose bound reaches the item's threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, named, found in _blocks(batches, queries):
            item, at = np.nonzero((found >= thresholds[:, None]) & (found > 0) & named)
            yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(ids[at])], names=["item", "doc_id"])
    return run


def _score(queries: Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, doc, score = [], [], []
            for row, text, items in zip(*(c.to_pylist() for c in batch.columns)):
                item += items
                doc += [row] * len(items)
                score += queries.score(text, items)
            yield pa.record_batch([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                  names=["item", "doc_id", "score"])
    return run


def _ranked(pairs: DataFrame, documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` documents of each item by exact score, of those in ``pairs (item, doc_id)``."""
    wanted = stage_table(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "search")
    few = wanted.count() <= BROADCAST_ROWS
    scored = (documents.join(F.broadcast(wanted) if few else wanted, "doc_id").select("doc_id", "text", "items")
              .mapInArrow(_score(queries), "item int, doc_id long, score long").where("score > 0"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(documents: DataFrame, index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``.

    ``index`` is that of ``documents``. ``items`` has ``item_id`` and ``text``; items of one id are one
    item with the terms of all their texts, each counted once. Scores are whole numbers: a term weighs
    more the fewer documents hold it, and its occurrences count less the more there are and the longer the
    document is. Only scores above 0 count, so an item without terms, or of terms that no document has,
    has no row. Equal scores rank by ``doc_id``. Repeated documents each have a rank; those without an id
    count in the statistics but have none.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    lengths = index.select(F.explode("lengths").alias("n")).agg(F.count("*"), F.sum("n")).first()
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(folded, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), F.lit(0)).cast("array<binary>")
    wanted = stage_table(items.select("item_id", F.explode(found).alias("term")).distinct(), "search")
    known, size = wanted.select("term").distinct(), wanted.count()
    held = index.select(F.inline(F.arrays_zip("terms", "held"))).withColumnRenamed("terms", "term")
    held = held.join(F.broadcast(known) if size <= BROADCAST_ROWS else known, "term")
    parts = -(-size // TERMS_AT_ONCE)
    wanted = stage_table(wanted.join(held.groupBy("term").agg(F.sum("held").alias("df")), "term").select(
        "item_id", "term", "df", F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))).alias("part")), "search")
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    signed = index.select("doc_ids", "lengths", "width", "slices")
    for part in range(parts):
        rows = wanted.where(F.col("part") == part).select("item_id", "term", "df").collect()
        queries = Queries(rows, *lengths)
        if not queries.ids:
            continue
        likely = signed.mapInArrow(_most_likely(queries, top), "item int, doc_id long, bound float")
        nth = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
        first = _ranked(likely.withColumn("nth", nth).where(F.col("nth") <= top), documents, queries, top)
        thresholds = np.zeros(len(queries.ids), np.float32)
        for r in first.where(F.col("rank") == top).collect():
            thresholds[r["item"]] = r["score"]
        left = signed.mapInArrow(_not_excluded(queries, thresholds), "item int, doc_id long")
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {kind}")
        ranked = _ranked(left, documents, queries, top).join(F.broadcast(names), "item")
        result = result.union(stage_table(ranked.select("item_id", "rank", "doc_id", "score"), "search"))
    return result


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each ``benchmark`` item best, of all ``documents``."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(documents, index_documents(documents), items)
