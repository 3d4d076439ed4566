"""Language of texts by unigram models over the pieces of a fixed public vocabulary.

Each language has a probability for each piece. A word's probability is the sum over all ways to
cut it into pieces, by the forward algorithm, so a language isn't judged by one segmentation that
was made for another. Pieces don't reach over word ends, so a text's log probability is the sum over
its words, and each distinct word of a batch is worked out once, all words side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.hashing import RangeHasher, mix
from tidewatch.llm.sampling import collect_texts, sample_by_label

#: Documents of each language that the piece probabilities are counted in, and their characters in all, at most.
FIT_DOCUMENTS = 1500
FIT_CHARS = 12_000_000
#: Bytes of a word that are scored together; longer words are cut.
MOST_BYTES = 48
_TABLE_BITS = 20
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


class LanguageModel:
    """Piece probabilities for each of ``languages``, looked up by the pieces' hashes."""

    def __init__(self, languages: list[str], pieces: list[bytes], chances: np.ndarray, other: np.ndarray):
        self.languages, self.longest = languages, max(map(len, pieces), default=1)
        hashes = np.array([RangeHasher(np.frombuffer(p, np.uint8)).ranges(0, len(p)) for p in pieces], np.uint64)
        hashes = mix(hashes)
        order = np.argsort(hashes)
        self.hashes, self.chances = hashes[order], np.vstack([chances[order], np.zeros(len(languages))])
        self.other = other
        self.first = np.searchsorted(self.hashes, np.arange(1 << _TABLE_BITS, dtype=np.uint64) << np.uint64(64 - _TABLE_BITS))

    def piece(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of ``chances``; the last one, of zeros, for what is no piece."""
        at = self.first[hashes >> np.uint64(64 - _TABLE_BITS)]
        out = np.full(len(at), len(self.hashes))
        for step in range(3):
            near = np.minimum(at + step, len(self.hashes) - 1)
            out = np.where(self.hashes[near] == hashes, near, out)
        return out

    def word_scores(self, hashes: RangeHasher, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log probability of each byte range in each language."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        sums = np.zeros((int(size.max(initial=0)) + 1, len(start), len(self.languages)))
        sums[0] = 1
        for to in range(1, len(sums)):
            live = int(np.searchsorted(-size, -to, "right"))
            here = sums[to - 1, :live] * self.other
            for width in range(1, min(to, self.longest) + 1):
                at = start[:live] + to - width
                row = self.piece(mix(hashes.ranges(at, at + width)))
                hit = np.flatnonzero(row < len(self.hashes))
                here[hit] += sums[to - width, hit] * self.chances[row[hit]]
            sums[to, :live] = here
        out = np.empty((len(start), len(self.languages)))
        out[order] = np.log(np.maximum(sums[size, np.arange(len(start))], 1e-300))
        return out

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text's words in each language."""
        texts = pc.utf8_lower(texts.cast(pa.large_string())).fill_null("")
        limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0]:limits[-1]]
        limits = limits - limits[0]
        inside = np.concatenate(([False], _IN_WORD[raw], [False]))
        change = inside[1:] != inside[:-1]
        change[limits] |= inside[1:][limits]  # a text's end is a word's end
        start = np.flatnonzero(change & inside[1:])
        end = np.flatnonzero((change & inside[:-1]))
        # A word goes on from one text into the next: both parts are words.
        more = (end - start - 1) // MOST_BYTES
        if more.any():
            part = np.concatenate([np.arange(n + 1) for n in more])
            start = np.repeat(start, more + 1) + part * MOST_BYTES
            end = np.minimum(np.repeat(end, more + 1), start + MOST_BYTES)
        hashes = RangeHasher(raw)
        _, first, of = np.unique(mix(hashes.ranges(start, end)), return_index=True, return_inverse=True)
        scores = self.word_scores(hashes, start[first], end[first]) if len(first) else np.zeros((0, len(self.languages)))
        text = np.searchsorted(limits, start, "right") - 1
        return np.stack([np.bincount(text, scores[of, k], len(texts)) for k in range(len(self.languages))], axis=1)


def fit_languages(texts: pd.DataFrame, vocabulary: str) -> LanguageModel:
    """Counts pieces in ``texts (text, lang)`` with the public segmentation of ``vocabulary``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    names = sorted(texts["lang"].unique())
    counts = np.zeros((len(model), len(names)))
    for k, name in enumerate(names):
        for text in texts.loc[texts["lang"] == name, "text"]:
            words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
            ids = [i for word in model.encode(words) for i in word]
            counts[:, k] += np.bincount(ids, minlength=len(model))
    names_of = [model.id_to_piece(i).replace("▁", "") for i in range(len(model))]
    merged: dict[bytes, np.ndarray] = {}
    for i, piece in enumerate(names_of):
        if piece and piece.lower() == piece and not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            merged[piece.encode()] = merged.get(piece.encode(), 0) + counts[i]
    table = np.array(list(merged.values())).reshape(len(merged), len(names)) + 0.05
    total = table.sum(axis=0) * 1.001
    return LanguageModel(names, list(merged), table / total, np.full(len(names), 1e-6))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the language's share of the probability.

    A null text or one without a letter is ``und`` with score 0. Existing columns of these names are
    replaced; all others, and repeated rows, stay as they are.
    """
    rows = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model_part for at in range(0, len(texts), 500)
                     for model_part in [model.text_scores(texts.slice(at, 500))]]
            scores = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            if not model.languages:
                known[:], scores = False, np.zeros((len(texts), 1))
            share = np.exp(scores - scores.max(axis=1, keepdims=True))
            best = scores.argmax(axis=1)
            name = [model.languages[b] if k else "und" for b, k in zip(best, known)]
            yield pa.StructArray.from_arrays(
                [pa.array(name, pa.string()), pa.array(np.where(known, 1 / share.sum(axis=1), 0.0))],
                names=["lang_pred", "score"])

    from pyspark.sql.functions import arrow_udf
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    predicted = arrow_udf(run, "lang_pred string, score double")
    return rows.withColumn("_language", predicted("text")).select(*rows.columns, "_language.*")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    fit = documents.where(~held_out).where("lang IS NOT NULL")
    model = fit_languages(collect_texts(sample_by_label(fit, "lang", FIT_DOCUMENTS), FIT_CHARS),
                          os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
