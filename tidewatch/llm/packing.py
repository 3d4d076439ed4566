"""Packing of documents into training sequences of a fixed number of tokens.

Only lengths matter for a packing, and there are at most ``capacity`` different ones, so the plan
is made for counts of lengths. It is as small for a large corpus as for a small one:

1. Reduction by dominance (Martello and Toth): a longest piece is fixed together with a set of at
   most two others if no other filling of its sequence can be better, until no such set is left.
   The packing of the rest is then a smaller problem, with no loss.
2. Best fit for the rest, longest first: a piece goes to the fullest sequence that it fits in.

The plan says, for each length, where its first, second, ... piece goes. Pieces are numbered within
their length by counts over many small groups, so a very common length is never in one task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import stage_table

#: Words whose tokens a task keeps at hand: so many of late, and as many from before.
KNOWN_WORDS = 400_000
#: Bytes of text that are looked up at once, unless a single text has more.
SLICE_BYTES = 4 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of texts, from those of their words.

    Holds for tokenizers that cut at white space and drop it before they merge anything. If one also
    ignores case and parts a word from the stop after it, these forms of a word are encoded once.
    """

    #: Stands between words that are encoded together.
    MARK = "\ue000"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}
        self.mark = np.array(next(self._ids([self.MARK])), "<u4")
        self.folds = self._encode(["Ab."])[0] == b"".join(self._encode(["ab", "."]))

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for k in range(0, len(texts), 16):  # what the tokenizer returns is many times as large as the ids
            for found in self.tokenizer.encode_batch_fast(texts[k:k + 16], add_special_tokens=False):
                yield found.ids

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word; many words are encoded as one text, which costs less than one by one."""
        if any(self.MARK in w for w in words):
            return [np.array(ids, "<u4").tobytes() for ids in self._ids(words)]
        out, size = [], len(self.mark)
        for ids in self._ids([f" {self.MARK} ".join(words[k:k + 256]) for k in range(0, len(words), 256)]):
            ids = np.array(ids, "<u4")
            at = np.flatnonzero(ids == self.mark[0])
            for k in range(1, size):
                at = at[ids[at + k] == self.mark[k]]
            data, ends = ids.tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
            out += [data[a:b] for a, b in zip([0, *(e + 4 * size for e in ends)], ends)]
        return out

    def _learn(self, words: set[bytes]) -> None:
        """Have the tokens of ``words`` in ``known``. Older ones that are met again stay for longer."""
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.known]
        self.known.update(zip(new, self._encode([w.decode() for w in new])))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (as binary) in a row, and where each text's ids end.

        Each different word is looked up once; the ids are then gathered by the words' numbers.
        """
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.cast(pa.large_binary()).to_pylist()
        if self.folds:  # bytes: ASCII letters and digits only
            stems = [(w[:-1], w[-1:]) if w.endswith((b".", b",")) and w[-2:-1].isalnum() else (w, b"")
                     for w in map(bytes.lower, names)]
        else:
            stems = [(w, b"") for w in names]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        self.known[b""] = b""
        self._learn({part for parts in stems for part in parts})
        found = [self.known[a] + self.known[b] for a, b in stems]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, start = np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size
        number = coded.indices.to_numpy()
        sizes = size[number]
        ends = np.cumsum(sizes)
        ids = flat[np.repeat(start[number] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        last = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        return ids, np.append(0, ends)[last]


_loaded: dict[str, WordTokens] = {}


def _slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """``column`` in slices of about ``most_bytes``, or one text."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, "right")))
        yield at, to
        at = to


def _cut_pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _loaded:  # kept for the worker's next tasks
            _loaded[path] = WordTokens(path)
        tokens = _loaded[path]
        for batch in batches:
            for low, high in _slices(batch.column(1), SLICE_BYTES):
                ids, ends = tokens.ids(batch.column(1)[low:high])
                out = []
                for row, start, end in zip(batch.column(0)[low:high].to_pylist(), [0, *ends], ends):
                    own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                    out += [(row, at // capacity, at, len(part), zlib.crc32(part.tobytes()))
                            for at in range(0, len(own), capacity) for part in (own[at:at + capacity],)]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class _Lengths:
    """Counts of lengths with searches by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts, self.sorted = dict(counts), sorted(counts)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length], self.sorted[bisect_left(self.sorted, length)]

    def longest(self, most: int, without: tuple[int, ...] = ()) -> int:
        """The longest piece of at most ``most`` tokens beside those in ``without``; 0: none."""
        at = bisect_left(self.sorted, most + 1) - 1
        while at >= 0 and self.counts[self.sorted[at]] <= without.count(self.sorted[at]):
            at -= 1
        return self.sorted[at] if at >= 0 else 0

    def shortest(self, how_many: int, over: int = 0, without: tuple[int, ...] = ()) -> list[int]:
        """The ``how_many`` shortest pieces above ``over`` beside those in ``without``."""
        out, at = [], bisect_left(self.sorted, over + 1)
        while at < len(self.sorted) and len(out) < how_many:
            length = self.sorted[at]
            free = self.counts[length] - without.count(length)
            out += [length] * min(max(free, 0), how_many - len(out))
            at += 1
        return out


def dominant_set(lengths: _Lengths, first: int, capacity: int) -> tuple[int, ...] | None:
    """Companions of a piece that no other companions can beat, or None if that can't be told."""
    room = capacity - first
    a = lengths.longest(room, (first,))
    if not a:
        return ()
    low = lengths.shortest(3, 0, (first,))
    if a == room or len(low) < 2 or low[0] + low[1] > room:
        return (a,)
    if len(low) == 3 and sum(low) <= room:
        return None
    # Two others fit and three don't. The best pair with ``a`` wins unless both of another pair
    # are longer than its shorter one.
    b = lengths.longest(room - a, (first, a))
    if b:
        higher = lengths.shortest(2, b, (first,))
        if len(higher) < 2 or sum(higher) > room:
            return (a, b)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """``(length, first number, pieces in a sequence, first sequence, offset, pieces)`` rows.

    Pieces of a length are numbered from 0; a row places ``pieces`` of them from ``first number`` on.
    """
    left, plan, placed, sequences = _Lengths(counts), [], dict.fromkeys(counts, 0), 0

    def place(length: int, each: int, sequence: int, offset: int, count: int) -> None:
        plan.append((length, placed[length], each, sequence, offset, count))
        placed[length] += count

    for length in sorted(counts, reverse=True):
        while length in left.counts and (others := dominant_set(left, length, capacity)) is not None:
            chosen = (length, *others)
            times = min(left.counts[x] // chosen.count(x) for x in chosen)
            offset = 0
            for x in chosen:
                place(x, 1, sequences, offset, times)
                left.take(x, times)
                offset += x
            sequences += times

    open_at: dict[int, list[tuple[int, int]]] = {}  # sequences (first, count) by free tokens
    frees: list[int] = []

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in open_at:
                insort(frees, free)
            open_at.setdefault(free, []).append((first, count))

    for length in reversed(left.sorted):
        count = left.counts[length]
        while count:
            at = bisect_left(frees, length)
            if at < len(frees):
                free = frees[at]
                first, many = open_at[free].pop()
                if not open_at[free]:
                    del open_at[free], frees[at]
            else:
                free, first = capacity, sequences
                many = -(-count // (capacity // length))
                sequences += many
            each = free // length
            full = min(many, count // each)
            rest = min(count - full * each, each) if full < many else 0
            if full:
                place(length, each, first, capacity - free, full * each)
            if rest:
                place(length, rest, first + full, capacity - free, rest)
            leave(free - each * length, first, full)
            leave(free - rest * length, first + full, 1 if rest else 0)
            leave(free, first + full + bool(rest), many - full - bool(rest))
            count -= full * each + rest
    return plan


def _look_up(plan: list[tuple[int, ...]]):
    """Adds the place of each piece; the plan has some thousand rows whatever the corpus."""
    rows = np.array(sorted(plan), np.int64).reshape(-1, 6)
    key = rows[:, 0] << 44 | rows[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, each, sequence, offset, _ = rows[np.searchsorted(key, length << 44 | number, "right") - 1].T
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(sequence + (number - first) // each),
                 pa.array(offset + (number - first) % each * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The place of each document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every task can read. A document is its text's
    ids and ``end_id``; a null text is an empty one. Longer documents are cut every ``capacity``
    tokens. Returns for each piece ``doc_id, piece, start, length, ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. Repeated rows are packed each. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    cut = rows.mapInArrow(_cut_pieces(tokenizer, capacity, end_id), _PIECES)
    cut = stage_table(cut.withColumn("task", F.spark_partition_id()), "packing")
    groups = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    within = Window.partitionBy("length", "task").orderBy("doc_id", "piece")
    numbered = (cut.withColumn("nth", F.row_number().over(within)).join(groups, ["length", "task"])
                .select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("before") + F.col("nth") - 1).alias("number")))
    return numbered.mapInArrow(_look_up(plan_packing(counts, capacity)),
                               _PIECES + ", sequence_id long, offset long")


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
