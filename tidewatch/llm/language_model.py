"""Interpolated bigram language model: learning from a corpus and scoring its texts.

The probability of a token after another is a mixture of maximum-likelihood estimates: bigram,
unigram and uniform. The mixture weights depend on how often the context occurs (its bucket) and
come from expectation-maximisation on deleted counts: each occurrence in the training texts is
predicted from all others (deleted interpolation).

Counts are over all training texts and far too many for one machine. Texts are hashed once into
blocks of token numbers. Each block sends its distinct n-grams to the partition that owns their hash
range, as sorted arrays, and gets their corpus counts back in the same order. Arrays and not rows,
because nearly every other token of a corpus is a new bigram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.hashing import mix, word_hashes
from tidewatch.session import stage_table

#: Tokens in a block, unless a single text has more.
BLOCK_TOKENS = 1_500_000
#: Hash ranges that counts are added up in: about one for each block, so that each stays as small.
MOST_RANGES = 1 << 14
BUCKETS = 24
_NO_ID = -2**63
_END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "block string, docs binary, learn binary, sizes binary, words binary, tokens binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, compressed: their high bytes are nearly all the same.

    They are shuffled several times, and Spark's own compression of shuffled data looks for repeated
    strings only, which such numbers hardly have.
    """
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into their block's sorted word hashes."""
    import uuid

    def block():
        words, tokens = np.unique(np.concatenate([h for _, _, h in rows]), return_inverse=True)
        values = (np.array([_NO_ID if d is None else d for d, _, _ in rows], np.int64), np.array([x for _, x, _ in rows], bool),
                  np.array([len(h) for _, _, h in rows], np.int64))
        packed = [*map(_pack, values), _pack_sorted(words), _pack(tokens.astype(np.uint32))]
        return pa.record_batch([pa.array([uuid.uuid4().hex]), *(pa.array([v]) for v in packed)],
                               names=[c.split()[0] for c in _BLOCKS.split(", ")])

    rows, size = [], 0
    for batch in batches:
        for row, learn, text in zip(*batch.columns):
            rows.append((row.as_py(), bool(learn.as_py()), np.append(word_hashes(text.as_py()), _END)))
            size += len(rows[-1][2])
            if size >= BLOCK_TOKENS:
                yield block()
                rows, size = [], 0
    if rows:
        yield block()


class _Block:
    """One block's n-grams: distinct words, distinct pairs, and the pair of each token."""

    def __init__(self, row):
        self.docs, self.sizes = _unpack(row["docs"], np.int64), _unpack(row["sizes"], np.int64)
        self.words, self.tokens = _unpack_sorted(row["words"]), _unpack(row["tokens"], np.uint32)
        self.learn = np.repeat(_unpack(row["learn"], np.bool_), self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.starts] = np.searchsorted(self.words, _END)  # a text begins after an end
        pairs = mix(self.words[before] * _FACTOR + self.words[self.tokens])
        self.pairs, where, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        self.context, self.last = before[where], self.tokens[where]


def _send_grams(ranges: int):
    limits = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block(row)
                for order, keys, of in ((1, b.words, b.tokens), (2, b.pairs, b.pair)):
                    counts = np.bincount(of[b.learn], minlength=len(keys)).astype(np.uint32)
                    cut = np.concatenate(([0], np.searchsorted(keys, limits), [len(keys)]))
                    yield pa.record_batch(
                        [pa.array([row["block"]] * ranges), pa.array([order] * ranges, pa.int32()),
                         pa.array(range(ranges), pa.int32()),
                         pa.array([_pack_sorted(keys[i:j]) for i, j in zip(cut, cut[1:])]),
                         pa.array([_pack(counts[i:j]) for i, j in zip(cut, cut[1:])])],
                        names=["block", "gram", "part", "keys", "counts"])
    return run


def _add_up(frame: pd.DataFrame) -> pd.DataFrame:
    """The corpus counts of one hash range, for each block in the order of its keys."""
    keys = [_unpack_sorted(k) for k in frame["keys"]]
    every, of = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([_unpack(c, np.uint32) for c in frame["counts"]])
    total = np.bincount(of, own, len(every)).astype(np.uint64)
    parts = np.split(total[of], np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({
        "block": frame["block"], "gram": frame["gram"], "part": frame["part"],
        "totals": [_pack(p) for p in parts],
        "seen": [int(total.sum())] + [0] * (len(keys) - 1),
        "kinds": [int((total > 0).sum())] + [0] * (len(keys) - 1)})


def _estimates(frame: pd.DataFrame, block: pd.DataFrame, seen: int, kinds: int, held_out: bool):
    """The block, and for each distinct pair its bucket and three estimates.

    ``held_out`` leaves out the occurrence that is being predicted.
    """
    b = _Block(block.iloc[0])
    counts = {}
    for gram, parts in frame.sort_values("part").groupby("gram"):
        counts[gram] = np.concatenate([_unpack(t, np.uint64) for t in parts["totals"]]).astype(np.float64)
    word, pair = counts[1], counts[2]
    less = 1.0 if held_out else 0.0
    context = np.maximum(word[b.context] - less, 0)
    bucket = np.minimum(np.ceil(np.log2(context + 1)), BUCKETS - 1).astype(np.int64)
    two = np.divide(np.maximum(pair - less, 0), context, out=np.zeros(len(pair)), where=context > 0)
    one = np.maximum(word[b.last] - less, 0) / max(seen - less, 1)
    return b, word, bucket, np.stack([np.minimum(two, 1), one, np.full(len(two), 1 / (kinds + 1))])


def _cells(seen: int, kinds: int):
    """Occurrences by context bucket and by estimates, to a quarter of a power of two."""
    def run(_, totals: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        b, _, bucket, p = _estimates(totals, block, seen, kinds, held_out=True)
        occurs = np.bincount(b.pair[b.learn], minlength=len(b.pairs))
        steps = np.round(np.log2(np.maximum(p[:2], 2.0**-60)) * 4).astype(np.int64)
        cells = pd.DataFrame({"bucket": bucket, "two": steps[0], "one": steps[1], "n": occurs})
        return cells[cells["n"] > 0].groupby(["bucket", "two", "one"], as_index=False)["n"].sum()
    return run


def fit_weights(cells: pd.DataFrame, kinds: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights for each context bucket by expectation-maximisation."""
    weights = np.tile([0.1, 0.8, 0.1], (BUCKETS, 1))
    p = np.stack([np.where(cells[c] <= -240, 0, 2.0 ** (cells[c] / 4)) for c in ("two", "one")]
                 + [np.full(len(cells), 1 / (kinds + 1))], axis=1)
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy(np.float64)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        added = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], axis=1) + 0.01
        weights = added / added.sum(axis=1, keepdims=True)
    return weights


def _score(seen: int, kinds: int, weights: np.ndarray):
    def run(_, totals: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        b, word, bucket, p = _estimates(totals, block, seen, kinds, held_out=False)
        pair = np.log10((weights[bucket] * p.T).sum(axis=1))
        plain = np.log10((word + 1) / (seen + kinds + 1))
        return pd.DataFrame({
            "row_id": b.docs, "n_tokens": b.sizes,
            "n_known": np.add.reduceat((word > 0)[b.tokens].astype(np.int64), b.starts),
            "train_tokens": seen, "base_score": np.add.reduceat(plain[b.tokens], b.starts),
            "score": np.add.reduceat(pair[b.pair], b.starts)})
    return run


def score_texts(documents: DataFrame, learn) -> DataFrame:
    """Log10 probability of each text under a model of the texts for which ``learn`` holds.

    Tokens are words between ASCII white space with A-Z lower-cased, and one end for each text; a
    null text is an empty one. Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one unigrams) and ``score``. A row for which ``learn`` is null
    is not learned from. Repeated rows count as often as they are there. With no row to learn from,
    all words are equally unlikely; an empty table gives an empty result. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), learn.alias("learn"), "text")
    blocks = stage_table(rows.mapInArrow(_to_blocks, _BLOCKS), "language_model")
    ranges = min(MOST_RANGES, max(16, 1 << blocks.count().bit_length()))
    grams = blocks.mapInArrow(_send_grams(ranges), "block string, gram int, part int, keys binary, counts binary")
    totals = stage_table(grams.groupBy("gram", "part").applyInPandas(
        _add_up, "block string, gram int, part int, totals binary, seen long, kinds long"),
        "language_model")
    seen, kinds = totals.where("gram = 1").agg(F.sum("seen"), F.sum("kinds")).first()
    seen, kinds = seen or 0, kinds or 0
    together = totals.groupBy("block").cogroup(blocks.groupBy("block"))
    cells = (together.applyInPandas(_cells(seen, kinds), "bucket long, two long, one long, n long")
             .groupBy("bucket", "two", "one").agg(F.sum("n").alias("n")).toPandas()
             .sort_values(["bucket", "two", "one"]))  # sums of floats depend on their order
    scored = together.applyInPandas(
        _score(seen, kinds, fit_weights(cells, kinds)),
        "row_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    doc_id = F.when(F.col("row_id") != _NO_ID, F.col("row_id")).alias("doc_id")
    return scored.select(doc_id, *scored.columns[1:])


def held_out_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~fold)
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
