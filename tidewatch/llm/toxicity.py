"""Toxicity of documents and their sentences, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is. Each sentence has a
logistic score over its words, and a document's score is their noisy-or, 1 - prod(1 - p). Training
sees document labels only; the sentence scores then tell where the offence is.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.sampling import collect_texts, sample_by_label

#: Labelled documents of each kind that the model is fitted on, and their characters in all, at most.
FIT_DOCUMENTS = 2500
FIT_CHARS = 20_000_000
_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"\w+")


def sentences(text: str) -> list[str]:
    """The sentences of a text that have a word."""
    return [s for s in _SENTENCE_END.split(text) if _WORD.search(s)]


def features(sentence: str) -> set[str]:
    """A sentence's lower-case words, and their stems, so that unseen forms of a word count too."""
    words = set(_WORD.findall(sentence.lower()))
    return words.union([w[:4] + "-" for w in words if len(w) > 4], [w[:5] + "-" for w in words if len(w) > 5])


class ToxicityModel:
    """Feature weights of a sentence's score, and its bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def sentence_score(self, sentence: str) -> float:
        known = self.weights.keys() & features(sentence)
        total = self.bias + sum(self.weights[w] for w in known)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    def score(self, text: str | None) -> tuple[float, float, str | None]:
        """The document's score, and the score and text of its worst sentence."""
        clean, worst, where = 1.0, 0.0, None
        for sentence in sentences(text or ""):
            p = self.sentence_score(sentence)
            clean *= 1 - p
            if p > worst:
                worst, where = p, sentence
        return 1 - clean, worst, where


def fit_toxicity(texts: list[str], toxic: list[int], steps: int = 200, rate: float = 0.1,
                 shrink: float = 2e-4, least_documents: int = 4) -> ToxicityModel:
    """Fits by gradient steps on the likelihood of document labels; rare words have no weight."""
    vocabulary: dict[str, int] = {}
    codes, in_sentence, in_document = array("q"), array("q"), array("q")
    for d, text in enumerate(texts):
        for sentence in sentences(text):
            found = [vocabulary.setdefault(f, len(vocabulary)) for f in features(sentence)]
            codes.extend(found)
            in_sentence.extend([len(in_document)] * len(found))
            in_document.append(d)
    if not in_document or len(set(toxic)) < 2:
        share = sum(toxic) / len(toxic) if toxic else 0.0
        return ToxicityModel({}, 20.0 if share == 1 else -20.0)
    codes, in_sentence, in_document = (np.array(x) for x in (codes, in_sentence, in_document))
    seen = pd.DataFrame({"w": codes, "d": in_document[in_sentence]}).drop_duplicates()["w"]
    keep = (np.bincount(seen, minlength=len(vocabulary)) >= least_documents)[codes]
    codes, in_sentence = codes[keep], in_sentence[keep]
    y = np.array(toxic, float)
    weight = np.zeros(len(vocabulary) + 1)
    weight[-1] = -4.0
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        z = weight[-1] + np.bincount(in_sentence, weight[codes], len(in_document))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        any_toxic = 1 - np.exp(np.bincount(in_document, np.log1p(-p), len(y)))
        slope = p * (1 - y / np.maximum(any_toxic, 1e-9))[in_document] / len(y)
        gradient = np.append(np.bincount(codes, slope[in_sentence], len(vocabulary)), slope.sum())
        gradient[:-1] += shrink * np.sign(weight[:-1])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weight) if abs(x) > 0.2}, float(weight[-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, learn=None) -> ToxicityModel:
    """A model of ``labels.toxic``, from a bounded sample of the documents where ``learn`` holds.

    Without ``learn``, all labelled documents can be in the sample.
    """
    learn = F.lit(True) if learn is None else learn
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sample_by_label(known.where(learn), "toxic", FIT_DOCUMENTS))  # bounded by that number
    sample = collect_texts(documents.where(learn).select("doc_id", "text").join(chosen, "doc_id"), FIT_CHARS)
    return fit_toxicity(list(sample["text"]), [int(x) for x in sample["toxic"]])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, ``worst_score`` and ``worst_sentence``.

    The score of a null, empty or wordless text is 0. Existing columns of these names are replaced;
    all others, and repeated rows, stay as they are.
    """
    new = ["score", "worst_score", "worst_sentence"]
    rows = documents.drop(*new)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(t) for t in texts], columns=new)

    scored = F.pandas_udf(run, "score double, worst_score double, worst_sentence string")
    return rows.withColumn("_toxicity", scored("text")).select(*rows.columns, "_toxicity.*")


def fold_of(doc_id: str, folds: int):
    """The remainder that decides which rows a model may learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from labels of four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = fold_of("doc_id", 5) == 0
    model = learn_toxicity(documents, labels, ~held_out)
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_score", "worst_sentence")
