"""Byte-level BPE: texts to token ids and ids back to bytes, by a tokenizer's ranks.

The library matches its split pattern by backtracking, which fails on very long texts. They are cut
first where no match of the pattern can reach across, so that the pieces give the ids of the whole:
before a space or line break that follows anything but white space, and between letters and digits or
punctuation. A long run of white space is one match by itself, and is encoded without the pattern.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before bytes are merged: contractions, words and numbers with the space before
#: them, other signs, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters are cut.
LONG_TEXT = 1 << 16
# What the pattern takes for white space: Python's, but for the separators 1C to 1F.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{4096,}}")
#: A text goes on here with a new match, whatever stands before and after.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z一-龥])(?=[0-9!-/:-@\[-`{-~、。，])"
                   r"|(?<=[0-9])(?=[A-Za-z一-龥])")


def safe_pieces(text: str, size: int = LONG_TEXT) -> Iterator[tuple[str, bool]]:
    """``text`` in pieces of about ``size`` characters, or more where it can't be cut safely.

    With each comes whether it is a single match of the pattern.
    """
    at = 0
    while at < len(text):
        space = _LONG_SPACE.search(text, at)
        end = space.start() if space else len(text)
        while at < end:
            cut = _SAFE.search(text, at + size, end) if end - at > size else None
            yield text[at:cut.start() if cut else end], False
            at = cut.start() if cut else end
        if space:
            # The last space belongs to what follows.
            at = space.end() - (space.end() < len(text))
            yield text[end:at], True


class ByteTokens:
    """A tokenizer of the ranks in a file: a token's bytes in base64 and its rank on each line."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """For texts that are one match; few tasks ever need it."""
        return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LONG_TEXT:
            return self.split.encode_to_numpy(text)
        return np.concatenate([(self.whole if single else self.split).encode_to_numpy(piece)
                               for piece, single in safe_pieces(text)])

    def decode(self, ids: list[int]) -> bytes:
        return self.split.decode_bytes(ids)


_loaded: dict[tuple[str, str], ByteTokens] = {}


def _tokens(path: str, pattern: str) -> ByteTokens:
    """Kept for the next tasks of a worker."""
    if (path, pattern) not in _loaded:
        _loaded[path, pattern] = ByteTokens(path, pattern)
    return _loaded[path, pattern]


def encode_texts(rows: DataFrame, path: str, text: str = "text", to: str = "tokens",
                 pattern: str = PATTERN) -> DataFrame:
    """``rows`` with the token ids of column ``text`` in column ``to``.

    ``path`` names a rank file that every task can read. A null text is encoded like an empty one: to no
    ids. An existing column ``to`` is replaced; all others, and repeated rows, stay as they are.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _tokens(path, pattern)
        for batch in batches:
            ids = [known.encode(x.as_py() or "") for x in batch]  # holds one text at a time
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids], dtype=np.int32, casting="unsafe")
            del ids
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return rows.withColumn(to, F.arrow_udf(run, "array<int>")(F.col(text)))


def decode_tokens(rows: DataFrame, path: str, tokens: str = "tokens", to: str = "bytes",
                  pattern: str = PATTERN) -> DataFrame:
    """``rows`` with the bytes that the ids in column ``tokens`` stand for, in column ``to``.

    Ids may be cut anywhere, also within a character, so the result is binary. Null ids give no bytes.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _tokens(path, pattern)
        for batch in batches:
            flat, ends = batch.flatten().to_numpy(), np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            starts = np.append(0, ends[:-1]) if len(ends) else ends
            yield pa.array([known.decode(flat[a:b].tolist()) for a, b in zip(starts, ends)], pa.binary())

    return rows.withColumn(to, F.arrow_udf(run, "binary")(F.col(tokens)))


def tokenized_documents(spark, tables_dir: str) -> DataFrame:
    """Number and digest of the token ids of all ``documents``, and the digest of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = decode_tokens(encode_texts(documents, path), path)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))
