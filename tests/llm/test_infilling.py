"""Rearranged texts against a plain Python version and SQL. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from medallion.llm import infilling
from tests.helpers import assert_same_rows


def by_slices(doc_id, text):
    """(output, form, prefix length, middle length) by slicing."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", None, None
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return f"<S>{s}<P>{p}<M>{m}", "spm", a, b - a
    return f"<P>{p}<S>{s}<M>{m}", "psm", a, b - a


def test_cuts_equal_slices_and_texts_come_back(spark):
    rng = random.Random(1)
    parts = ["a", "é", "漢", "😀", "é", "\n", "\r\n", "$1", "\\", "<", ">", "P>", "<S", "{2}", " ", " ", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.choice((0, 1, 5, 60)))) for _ in range(400)]
    texts += [None, "", "x<P>y", "<M>", "a" * 1023 + "😀", "b" * 1024, "c\n" * 3000, "😀" * 300_000]
    rows = [(k, t, "kept", 1) for k, t in enumerate(texts)] + [(None, "no id at all", "kept", 2), (3, texts[3], "kept", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, infilling int")
    got = infilling.infill(df.drop("output").withColumn("n", F.lit("other")))
    got = got.withColumn("back", infilling.restore(F.col("output"), F.col("infilling.form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.back == (r.text or "") and r.n == "other"
        assert r.infilling.n == len(r.text or "")
        assert (r.output, *r.infilling[1:]) == by_slices(r.doc_id, r.text)
    assert {r.infilling.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.infill(df.limit(0)).count() == 0


def test_no_shuffle_and_no_python(spark, sf001):
    plan = infilling.infilled_documents(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Exchange", "Python", "Arrow"))


def test_registered_columns_match_duckdb(spark, sf01, odd):
    for tables in (sf01, odd):
        assert assert_same_rows(infilling.infilled_documents(spark, tables), infilling.INFILLED_DOCUMENTS_SQL, tables) > 0
