"""Packing, models, ledgers, surrogates and archives on small invented rows."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewatch.llm.language_model import _send_grams, _to_blocks, score_texts
from tidewatch.llm.languages import fit_languages, predict_languages
from tidewatch.llm.packing import WordTokens, pack_documents, plan_packing
from tidewatch.llm.private_data import assign_surrogates, replace_private_data
from tidewatch.llm.quality import ablations, quality_ledger
from tidewatch.llm.toxicity import fit_toxicity, score_toxicity
from tidewatch.llm.warc import capture_key, read_captures, resolve_revisits, write_archives, write_index

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _least_sequences(items, capacity):
    best = [len(items)]

    def put(k, free):
        if len(free) >= best[0]:
            return
        if k == len(items):
            best[0] = len(free)
            return
        for at in {f: i for i, f in enumerate(free) if f >= items[k]}.values():
            put(k + 1, [f - items[k] * (i == at) for i, f in enumerate(free)])
        put(k + 1, [*free, capacity - items[k]])

    put(0, [])
    return best[0]


def test_a_plan_is_gapless_and_near_the_optimum():
    pick, over = random.Random(3), 0
    for _ in range(300):
        capacity = pick.choice([10, 20, 30])
        items = sorted((pick.randint(1, capacity) for _ in range(pick.randint(1, 9))), reverse=True)
        placed, numbers = defaultdict(list), Counter()
        for length, first, each, sequence, offset, count in plan_packing(dict(Counter(items)), capacity):
            assert first == numbers[length]
            numbers[length] += count
            for k in range(count):
                placed[sequence + k // each].append((offset + k % each * length, length))
        assert numbers == Counter(items)
        for row in placed.values():
            row.sort()
            assert [o for o, _ in row] == [sum(n for _, n in row[:k]) for k in range(len(row))]
            assert sum(n for _, n in row) <= capacity
        over += len(placed) - _least_sequences(items, capacity)
    assert over <= 6


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's A test. Ärger, 12. x.y. 'S", "word " * 9000, "one two", "one two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_documents(rows, path).toPandas()
    for i, text in enumerate(texts):
        count = len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids) + 1
        assert got.loc[got["doc_id"] == i, "length"].sum() == count
    assert got.groupby("sequence_id")["length"].sum().max() <= 4096


def test_a_task_keeps_few_words_however_many_it_meets(monkeypatch):
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with monkeypatch.context() as patch:
        patch.setattr(tokens, "_encode", lambda words: [b"1234"] * len(words))  # only their number matters here
        for low in range(0, 1_100_000, 100_000):
            tokens.ids(pa.array([" ".join(map(str, range(low, low + 100_000)))]))
    assert sum(len(kept) for kept in vars(tokens).values() if isinstance(kept, dict)) < 1_000_000


def test_words_that_were_put_aside_keep_their_tokens(monkeypatch):
    monkeypatch.setattr("tidewatch.llm.packing.KNOWN_WORDS", 50)
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for low in range(0, 400, 40):
        texts = ["The end. Of", " ".join(f"Go{k}, é{k}." for k in range(low, low + 40)), "", "the END"]
        ids, ends = tokens.ids(pa.array(texts))
        want = [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == want


def test_base_scores_are_exact_and_the_model_beats_them(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(["the Cat sat", "a dog ran", "it was late"]) for _ in range(30)) for _ in range(40)]
    rows = [*enumerate(texts), (40, None), (41, "unseen words"), (None, "the cat")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t in rows}
    count = Counter(w for i, t in tokens.items() if i is not None and i % 4 for w in t)
    total = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(w in count for w in words)
    assert all(got[i].score > got[i].base_score for i in range(0, 40, 4))


def test_scores_do_not_depend_on_how_texts_are_spread(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("abcdefgh"[:2 + k % 7]) for _ in range(3 + k % 40)) for k in range(280)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(t, F.col("doc_id") % 4 != 0).collect()}
                 for t in (table.coalesce(1), table.repartition(70, "doc_id")))
    assert many == pytest.approx(one, rel=1e-12)


def test_counts_take_few_bytes_on_their_way():
    pick = random.Random(8)
    words = [f"w{int(pick.paretovariate(0.7)) % 50_000}" for _ in range(300_000)]
    texts = pa.array([" ".join(words[k:k + 300]) for k in range(0, len(words), 300)])
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array([True] * len(texts)), texts], names=["d", "l", "t"])
    blocks = list(_to_blocks(iter([batch])))
    size = lambda batches: sum(len(v) for b in batches for c in b.columns if pa.types.is_binary(c.type) for v in c.to_pylist())
    assert size(blocks) < 1.5 * len(words) and size(_send_grams(16)(iter(blocks))) < 0.6 * len(words)


def test_a_ledger_has_exact_measurements(spark):
    loop = "a b c d e f g h i "
    texts = [None, "", loop * 5, "x y\nx y\n \nz ###", " ".join(map(str, range(40))) + " " + loop + "é " + loop]
    got = quality_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in got.collect():
        w = WORD.findall(texts[r.doc_id] or "")
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    assert [r.n_dup_lines for r in got.orderBy("doc_id").collect()] == [0, 0, 0, 1, 0]
    costs = {r.rule: (r.n_failed, r.n_only) for r in ablations(got).collect()}
    assert costs["few_words"] == (3, 2) and costs["repeated_words"] == (2, 0)


def test_toxic_sentences_are_found_from_document_labels(spark):
    pick = random.Random(4)
    # Invented sentences; "grubbler" stands for an insult.
    plain = lambda: " ".join(pick.choice("sun rain tree road house bird".split()) for _ in range(6)) + ". "
    texts = [plain() + plain() + ("You grubbler. " if k % 2 else "") + plain() for k in range(200)]
    model = fit_toxicity(texts[:150], [k % 2 for k in range(150)])
    rows = [*enumerate(texts[150:]), (98, None), (99, "")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1 and r.doc_id < 50) for r in got)
    assert {r.worst_sentence.strip() for r in got if r.score >= 0.5} == {"You grubbler"}


def test_languages_are_told_apart(spark):
    own = {"de": "der die und ist nicht schön über ein".split(), "en": "the of and is not with over there".split()}
    pick = random.Random(6)
    text = lambda lang: " ".join(pick.choice(own[lang]) for _ in range(12))
    fit = pd.DataFrame([(text(k), k) for k in own for _ in range(30)], columns=["text", "lang"])
    model = fit_languages(fit, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(text("de"), "de"), (text("en").upper(), "en"), (None, "und"), ("", "und"), ("12 ½!", "und"),
            ("the" * 5000, "en")]
    got = predict_languages(spark.createDataFrame(rows, "text string, want string"), model).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got] and all(0 <= r.score <= 1 for r in got)


def test_surrogates_keep_identity_and_form(spark):
    # Invented personal data.
    a = "Mail Ann.Lee@corp.example.org or ann.lee@corp.example.org, call +1 (212) 555-0100. Mrs Lee, Mr Иванов"
    b = "Card 4111111111111111, host 10.20.30.40, password=hunter22 and +1 (212) 555-0100"
    rows = [(1, a, 5), (2, b, 5), (2, b, 5), (3, "clean text", 5), (4, None, 5), (5, "", 5)]
    got = replace_private_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "key").collect()
    by = {r.doc_id: r.text for r in got}
    assert len(got) == 6 and (by[3], by[4], by[5]) == ("clean text", None, "")
    mails = re.findall(r"\S+@[\w.]+\w", by[1])
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", by[1] + by[2])
    assert len(mails) == 2 and len(set(mails)) == 1 and len(phones) == 2 and len(set(phones)) == 1
    for secret in ("Lee", "lee@", "555-0100", "Иванов", "4111111111111111", "10.20.30.40", "hunter22"):
        assert secret not in by[1] + by[2]
    digits = [int(d) for d in re.search(r"\d{16}", by[2])[0]][::-1]
    assert sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_secrets_are_found_in_any_case_and_quoting(spark):
    # Invented secrets.
    token = "9233A8EC" * 5
    texts = [f'TOKEN = "{token}"', f"see {token} there", "password: hunter22", "Api_Key='hunter22'", "db_password=hunter22",
             '{"secret": "hunter22 and more"}', "token=p@hunter22", "the password is long"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_private_data(rows, "key").collect()}
    assert not any(s in t for t in got.values() for s in (token, "hunter22", "and more"))
    assert re.fullmatch('TOKEN = "([0-9A-F]{40})"', got[0])[1] == got[1].split()[1] and got[7] == texts[7]
    assert got[2].startswith("password: ") and got[5].startswith('{"secret": "') and got[5].endswith('"}')


def test_whole_names_and_later_mentions_are_replaced(spark):
    # Invented people.
    texts = ["Frau Anna Maria Schmidt came. Schmidt said so, and Anna's car left.", "Mr McDonald, Mrs O'Neill and Ms Lee-Jones",
             "Mr John F. Kennedy and Mr J.F. Kennedy", "Herr Dr. Ludwig van Beek", "г-жа Анна Иванова, г-н Иванов", "Mr said nothing"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_private_data(rows, "key").collect()}
    for part in "Anna Maria Schmidt Donald Neill Lee Jones John Kennedy Ludwig Beek Анна Иванов".split():
        assert not any(re.search(rf"\b{part}", t) for t in got.values()), part
    family = re.match(r"Frau \w+ \w+ (\w+) came\. (\w+) said so, and \w+'s car left\.$", got[0])
    assert family[1] == family[2] and got[5] == texts[5]
    john = re.match(r"Mr (\w)\w+ (\w)\. (\w+) and Mr (\w)\.(\w)\. (\w+)$", got[2])
    assert john.groups()[:3] == john.groups()[3:]


def test_surrogates_end_for_odd_values_and_long_addresses(spark):
    # Invented: a secret without letters or digits, an address of very many parts, and a clashing column.
    texts = ["password: ********", "at x@" + ".".join("a" * 20_000), "to me@here.org", None]
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, _key long")
    got = {r.doc_id: r for r in replace_private_data(rows, "key").collect()}
    assert re.fullmatch(r"password: [a-z]{8,}", got[0].text) and got[3].text is None
    assert not got[1].text.startswith(texts[1][:12]) and got[2].text.endswith(".example.org")
    assert {k: r["_key"] for k, r in got.items()} == {k: k for k in range(4)}


def test_surrogates_differ_when_a_form_has_few_values(spark):
    values = [str(k) for k in range(10)]  # 1 to 9 can only become each other
    found = assign_surrogates(spark.createDataFrame([("secret", v) for v in values], "kind string, value string"), "key").collect()
    assert {r.value for r in found} == set(values) and len({r.surrogate for r in found} - set(values)) == 10


def test_mentions_of_an_entity_share_a_surrogate(spark):
    # Invented personal data.
    texts = ["Mrs Anna Lee", "Mrs Lee", "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "+1 (212) 555-0100", "+12125550100", "212-555-0100"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_private_data(rows, "key").collect()}
    digits = [re.sub(r"\D", "", got[k]) for k in range(8)]
    assert got[0].split()[-1] == got[1].split()[-1] != "Lee"
    assert digits[2] == digits[3] == digits[4] != "4" + "1" * 15 and digits[5] == digits[6] == "1" + digits[7] != "12125550100"
    assert [re.sub(r"\d", "0", got[k]) for k in range(2, 8)] == [re.sub(r"\d", "0", t) for t in texts[2:]]


def test_archives_are_read_back_through_the_index(spark):
    rows = [(k, f"http://www.site{k % 7}.example/p?{k}", f"<p>{k % 5}é</p>") for k in range(40)]
    rows += [(50, None, None), (51, "not a url", ""), (40, "http://x.example", "é" * 70000)]
    folder = tempfile.mkdtemp(prefix="warc-") + "/archive"
    write_index(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder)
    keys = [(capture_key(u, i),) for i, u, _ in rows] + [("com,nowhere)/ 1",)]
    got = read_captures(spark, folder, spark.createDataFrame(keys, "capture_key string")).toPandas()
    last = {h or "": max(i for i, _, g in rows if (g or "") == (h or "")) for _, _, h in rows}
    assert len(got) == len(rows)
    for r, (i, _, html) in zip(got.sort_values("page_id").itertuples(), sorted(rows, key=lambda r: r[0])):
        own = last[html or ""] == i
        assert (r.page_id, r.record_type, r.payload_bytes) == (i, "response" if own else "revisit", len((html or "").encode()))
        assert r.payload == (html or "").encode() if own else r.refers_to == last[html or ""]
    records = read_captures(spark, folder, spark.createDataFrame(keys, "capture_key string"))
    whole = {r.page_id: (bytes(r.payload), r.payload_bytes) for r in resolve_revisits(records).collect()}
    assert whole == {i: ((html or "").encode(), len((html or "").encode())) for i, _, html in rows}
    alone = resolve_revisits(records.where("record_type = 'revisit'")).collect()
    assert len(alone) == len(rows) - len(set(last.values())) and {r.payload for r in alone} == {None}
