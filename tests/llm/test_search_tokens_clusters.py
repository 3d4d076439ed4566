"""Ranked search, byte-level tokens and clusters against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm.byte_tokens import LONG_TEXT, ByteTokens, decode_tokens, encode_texts, safe_pieces
from tidewatch.llm.clustering import cluster_vectors, first_centroids, greatest_approach, whole_vectors
from tidewatch.llm.search import index_documents, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(documents, items, top):
    counted = [(i, Counter(_terms(t))) for i, t in documents if _terms(t)]
    df = Counter(t for _, c in counted for t in c)
    size, total = len(counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m, score = 50 + (50 * sum(c.values()) * size) // total, 0
            for t in set(_terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark):
    pick = random.Random(4)
    words = [f"{w}{k}" for w in ("ab", "É", "日本", "x") for k in range(60)]
    fresh = lambda n: " ".join(pick.choice(words[:pick.choice([5, 40, 240])]) for _ in range(n))
    docs = [(k, fresh(pick.choice([1, 8, 60, 400]))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, "Ab0-AB0_ab1 " * 50), (404, fresh(30_000)), docs[7], (None, fresh(9))]
    docs += [(500 + k, docs[3][1]) for k in range(20)]  # ties
    items = [(k, fresh(12).upper()) for k in range(8)] + [(20, None), (21, "..."), (22, "nowhere"), (23, "x1, X1 x2")]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item long").repartition(3)
    got = search_documents(rows, index_documents(rows), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(tuple(r) for r in got.collect()) == _best(docs, items, 10)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(none, index_documents(none), item).count() == 0
    assert search_documents(none, index_documents(none), item.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_cut_texts_have_the_ids_of_the_whole(ranks):
    known, pick = ByteTokens(ranks), random.Random(1)
    parts = ["it's", " I'll", "a", "é", "日本。", "12", "3x", " ", "  ", "\n", "\n\n ", "\t", "\x1c", chr(0x3000), "'", "'s", "...", "é", "²", "😀"]
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(60))
        ids = [i for piece, _ in safe_pieces(text, pick.choice([1, 5, 20])) for i in known.split.encode_ordinary(piece)]
        assert ids == known.split.encode_ordinary(text)
    for text in ("a" + " " * 9000 + "b", " \n" * 5000, "x\n" + "\t" * 5000 + "\n1"):
        text = "word " * LONG_TEXT + text
        assert known.encode(text).tolist() == known.split.encode_ordinary(text)


def test_tokens_decode_to_the_text(spark, ranks):
    texts = [None, "", " ", "<|endoftext|> it's 日本 é", "y" * 200_000, " " * 3_000_000 + "z", "a b", "a b"]
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    got = decode_tokens(encode_texts(rows, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r.bytes) for r in got] == [(t or "").encode() for t in texts]
    assert [len(r.tokens) for r in got[:3]] == [0, 0, 1] and got[6].tokens == got[7].tokens
    assert encode_texts(rows.limit(0), ranks).count() == 0


def _lloyd(vectors, centroids, rounds):
    for step in range(rounds + 1):
        squares = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
        nearest = [min((squares(v, c), k) for k, c in enumerate(centroids)) for v in vectors]
        for k in range(len(centroids)) if step < rounds else ():
            own = [v for v, (_, n) in zip(vectors, nearest) if n == k]
            if own:
                centroids = [*centroids[:k], [sum(x) // len(own) for x in zip(*own)], *centroids[k + 1:]]
    return nearest, centroids


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_clusters_equal_those_of_comparing_all(spark, spread):
    pick = random.Random(8)
    middles = [[pick.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    vectors = [[x + pick.gauss(0, spread) for x in pick.choice(middles)] for _ in range(400)]
    rows = [(k, v) for k, v in enumerate([*vectors, *vectors[:9]])]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.inf] * 6), (905, [math.nan] * 6)]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, e array<double>"), "e", 6, 1024)
    first = first_centroids(table, 5, 3)
    names = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:5]
    whole = [[math.floor(1024 * x) for x in v] for _, v in rows]
    assert first == [whole[k] for k in names]
    for rounds in (0, 1, 10):
        found, centroids = cluster_vectors(table, first, rounds)
        nearest, want = _lloyd(whole, first, rounds)
        assert centroids == want
        assert sorted(tuple(r) for r in found.collect()) == [(k, n, d) for k, (d, n) in enumerate(nearest)]
    assert cluster_vectors(table.limit(0), [], 10)[0].count() == 0
    assert cluster_vectors(table.limit(0), first, 10)[1] == first


def test_no_point_of_a_sphere_is_approached_by_more_than_the_bound():
    pick = np.random.default_rng(0)
    for _ in range(300):
        centre, old, new = pick.normal(size=(3, 4)) * [[1], [3], [3]]
        radius = pick.uniform(0, 2)
        bound = greatest_approach(centre, radius, old, new)
        points = pick.normal(size=(200, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None]
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert nearer.max() <= bound + 1e-9 and bound <= np.linalg.norm(new - old) + 1e-9
