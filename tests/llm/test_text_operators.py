"""Personal data, benchmark items, toxicity and tokens. All texts and numbers are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medallion.llm import bpe, decontamination, pii, toxicity


def regex_spans(text):
    """The four base kinds by plain regular expressions."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and pii.luhn_valid(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                yield kind, *m.span(), True


def test_base_spans_equal_regular_expressions():
    rng = random.Random(1)
    parts = [*"0123456789.-+ ()@aé%", "x.y", "@a.b", "4111111111111111", "1.2.3.4", "://"]
    for _ in range(5000):
        chosen = rng.sample(parts, rng.choice((4, 9, 20)))
        text = "".join(rng.choices(chosen, k=rng.randint(0, 50)))
        assert [s for s in pii.find_spans(text) if s[3]] == list(regex_spans(text))


def test_further_spans_and_nulls(spark):
    text = "see ftp://ann:pw@host/x and IBAN GB82 WEST 1234 5698 7654 32, not IBAN GB00 WEST 1234 5698 7654 32"
    assert [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)] == [
        ("login", "ann:pw"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    df = spark.createDataFrame([(None,), ("",), ("a@b.c",)], "text string")
    assert [len(r[0]) for r in df.select(pii.personal_data(F.col("text"))).collect()] == [0, 0, 1]


def test_identifiers_after_cue_words():
    text = (
        "SSN: 123-45-6789, ssn 900-12-3456; Passport No. X1234567 passport to 2024. Account number is 0012 3456 78, "
        "account 2024 routing number 021000021 ROUTING 021000022 api_key='ab12cd34ef56ab78' API_KEY = abcdefghijklmnopqrst"
    )
    assert [(kind, text[a:b]) for kind, a, b, base in pii.find_spans(text) if not base] == [
        ("ssn", "123-45-6789"),
        ("passport", "X1234567"),
        ("account", "0012 3456 78"),
        ("routing", "021000021"),
        ("key", "ab12cd34ef56ab78"),
    ]


def test_accounts_before_words_in_capitals():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    for text in (
        f"IBAN {german} BIC COBADEFFXXX IBAN: {british} EUR 100",
        f"IBAN {german} IBAN {british}",
        f"IBAN {german}\nIBAN {british} 12 A B C D E F G H I J K L M N O P",
    ):
        assert [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"] == [german, british]


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [" ".join(word() for _ in range(n)) for n in (5, 12, 40, 90)]
    changed = items[3].split()
    changed[40] = "other"
    long = [word() for _ in range(5000)]
    docs = [(k, " ".join(long[:3000] + [f"«{item.upper()}, »"] + long[3000:])) for k, item in enumerate(items)]
    docs += [(9, " ".join(changed)), (10, items[2][:60]), (11, None), (12, ""), (None, items[0]), (0, "again"), (13, "two words")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([*enumerate(items), (7, "two words"), (8, None), (1, items[1])], "item_id long, text string")
    got = {(r.id, r.item_id): r.containment for r in decontamination.contained_items(df, tests).collect()}
    assert got.keys() == {(0, 0), (1, 1), (2, 2), (3, 3), (9, 3), (13, 7)}
    assert got[2, 2] >= 0.8 and 0.8 <= got[9, 3] < 1
    assert decontamination.contained_items(df.limit(0), tests).count() == 0


def test_items_shorter_than_a_shingle(spark):
    docs = [(0, "What is two plus TWO? Four."), (1, "two is plus two"), (2, "plus"), (3, ""), (4, None), (5, "we add two, plus two")]
    items = [(0, "two plus two"), (1, "Plus!"), (2, ""), (3, None), (4, "what is two plus two")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.id, r.item_id) for r in decontamination.contained_items(df, tests).collect()}
    assert got == {(0, 0), (0, 1), (0, 4), (1, 1), (2, 1), (5, 0), (5, 1)}


def test_items_in_any_quotes_and_without_spaces(spark):
    quoted, chinese, thai = "which river flows through the old town today", "哪条河流经过这座古老的城市", "แม่น้ำสายใดไหลผ่านเมืองเก่า"
    docs = [f"They asked “{quoted}”—twice", f"so ‹{quoted}›…", f"他们问：{chinese}？没有人知道。", f"เขาถามว่า{thai}หรือไม่", "哪条河", "old town"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")
    items = spark.createDataFrame(list(enumerate([quoted, chinese, thai])), "item_id int, text string")
    found = decontamination.contained_items(df, items).collect()
    assert {(r.id, r.item_id, r.containment) for r in found} == {(0, 0, 1), (1, 0, 1), (2, 1, 1), (3, 2, 1)}


def test_items_found_equal_all_pairs(spark):
    rng = random.Random(6)
    shingles = lambda text, n: {tuple(w[k : k + n]) for w in [text.split()] for k in range(len(w) - n + 1)}
    items = [" ".join(rng.choices("abcdefgh", k=rng.choice((2, 5, 9, 30)))) for _ in range(40)]
    docs = []
    for _ in range(120):
        kept = [w if rng.random() > 0.01 else "x" for w in rng.choice(items).split()]
        docs.append(" ".join([*rng.choices("abcdefgh", k=rng.randint(0, 40)), *kept, *rng.choices("abcdefgh", k=9)]))
    want = {}
    for i, item in enumerate(items):
        n = min(5, len(item.split()))
        for d, doc in enumerate(docs):
            share = len(shingles(item, n) & shingles(doc, n)) / len(shingles(item, n))
            if share >= 0.8:
                want[d, i] = share
    frames = [spark.createDataFrame(list(enumerate(t)), f"{k} int, text string") for t, k in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.id, r.item_id): r.containment for r in decontamination.contained_items(*frames).collect()} == want


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["zorgface", "zorghead", "plonker", "grubwit"]

    def text(toxic):
        words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(rng.randint(30, 300))]
        return " ".join(words[:20] + (rng.sample(bad, 2) if toxic else []) + words[20:])

    marks = np.array([k % 5 == 0 for k in range(1500)]).astype(int)
    texts = [text(m) for m in marks]
    model = toxicity.fit(texts[:1000], marks[:1000])
    assert ((model.scores(texts[1000:]) >= 0.7) == marks[1000:]).all()
    df = spark.createDataFrame([(None,), ("",), (texts[0],)], "text string")
    assert [r[0] >= 0.7 for r in df.select(toxicity.toxicity(F.col("text"), model)).collect()] == [False, False, True]
    assert toxicity.fit([], np.array([])).scores(["anything"])[0] < 0.1


def test_insults_in_any_case():
    texts = ["You are an idiot", "YOU IDIOT", "you're a clown", "You’re fools", "you are a teacher", "your idiot"]
    assert toxicity.voter_hits(texts, ["!insult"])[:, 0].tolist() == [1, 1, 1, 1, 0, 0]


def test_toxic_words_that_only_occur_together():
    rng = random.Random(5)
    marks = np.array([k % 5 == 0 for k in range(900)]).astype(int)
    texts = []
    for mark in marks:
        words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(60)]
        texts.append(" ".join(words[:20] + ["zorgfaced plonkerish grubwitted"] * mark + words[20:]))
    model = toxicity.fit(texts[:600], marks[:600])
    assert ((model.scores(texts[600:]) >= 0.7) == marks[600:]).all()


def test_tokens_equal_the_library(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["the", "ing", "a", " ", "  ", "\n", "é", "漢", "😀", "12", "'s", "!", "<|endoftext|>", "\x1c", "\xa0", "½"]
    texts = ["".join(rng.choices(rng.sample(parts, 5), k=rng.randint(0, 300))) for _ in range(300)] + ["ab" * 20_000]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    df = spark.createDataFrame([(k, t, None) for k, t in enumerate([*texts, None])], "k int, text string, ids string")
    got = bpe.decode(bpe.encode(df, "text", "ids", path), "ids", "back", path).orderBy("k").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [*want, []]
    assert [r.back for r in got] == [*texts, ""]
    assert bpe.encode_and_decode(df, "text", "ids", "text", path).orderBy("k").select("ids", "text").collect() == [
        (r.ids, r.back) for r in got
    ]
    monkeypatch.setattr(bpe, "LEAF", 32)
    with open(path, encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    assert [codec.halved(t).tolist() for t in texts[:-1] if t] == [w for w, t in zip(want, texts[:-1]) if t]


def test_long_texts_are_joined_from_halves(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    joins, join = [], codec.join
    monkeypatch.setattr(codec, "join", lambda *parts: joins.append(1) or join(*parts))
    text = "Many short words, and 12 numbers.\n" * 3000
    assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == codec.plain([text])[0].tolist()
    assert joins
