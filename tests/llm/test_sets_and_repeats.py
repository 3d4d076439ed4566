"""Near-duplicates, repeated passages and benchmark leaks against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

from tidewatch.llm.components import connected_components
from tidewatch.llm.decontamination import find_leaks, remove_leaks
from tidewatch.llm.jaccard import drop_near_duplicates, link_documents
from tidewatch.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component long, row_id long"  # the last two clash with own names


def _documents():
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    pick = random.Random(5)
    words = ["ab", "Cd", "efg", "é", "hij", "k.", "lm", "nop", "日本"]
    fresh = lambda n: [pick.choice(words) + str(pick.randrange(300)) for _ in range(n)]
    base, passage = fresh(120), " ".join(fresh(60))
    texts = [" ".join(base), " ".join(base), None, "", "  \n", "one", "one", "two words", "x" * 450, "a b c d e"]
    for edits in range(1, 9):
        copy = list(base)
        for _ in range(edits):
            copy[pick.randrange(120)] = "edit" + str(pick.randrange(999))
        texts.append(" ".join(copy))
    texts += [" ".join(fresh(80)) + " " + passage + "\n" + " ".join(fresh(pick.randrange(60))) for _ in range(4)]
    texts.append(" ".join(fresh(9000)))
    rows = [(i, t, -1, -1) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "one", -1, -1), (None, None, -1, -1)]


def _shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_those_of_all_pairs(spark):
    rows = _documents()
    sets = {i: _shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = link_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((i, len(_shingles(t)), root.get(i)) for i, t, *_ in rows)
    assert Counter(tuple(r) for r in got) == want
    kept = {r.doc_id for r in drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(root.values()) | {None}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_repeats_equal_those_of_all_windows(spark):
    rows = _documents()
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        rest = bytes(c for c, g in zip(b, gone) if not g)
        want[i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest()] += 1
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert Counter(tuple(r) for r in got) == want


def test_leaks_are_found_in_long_texts_only_if_most_of_an_item_is_there(spark):
    pick = random.Random(2)
    filler = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    items = [(k, filler(15 + 5 * k)) for k in range(6)] + [(6, "too short"), (7, None)]
    docs = [(k, f"{filler(3000)} {text.upper().replace(' ', ', ')}! {filler(50)}") for k, text in items[:6]]
    docs += [(10, " ".join(items[5][1].split()[:20]) + " " + filler(30)), (11, filler(100)), (12, None), (13, "too short")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()) == [(k, k) for k in range(6)]
    assert {r.doc_id for r in remove_leaks(docs, bench).collect()} == {10, 11, 12, 13}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert link_documents(none).count() == remove_repeats(none).count() == 0
    assert find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
