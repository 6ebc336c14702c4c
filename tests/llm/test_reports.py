"""The ready-made corpus reports over whole tables, recomputed in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from medallion.llm import pii, sharding, toxicity, warc
from tests.conftest import data_dir
from tests.llm.test_text_operators import regex_spans

TABLES = ["sf0.001", "odd"]


def rows_of(spark, tables, name):
    return spark.read.parquet(f"{data_dir(tables)}/{name}.parquet").collect()


@pytest.mark.parametrize("tables", TABLES)
def test_personal_data_report(spark, tables):
    want = []
    for row in rows_of(spark, tables, "documents"):
        spans = sorted(regex_spans(row.text or ""), key=lambda s: (pii.BASE_KINDS.index(s[0]), s[1]))
        counts = [sum(s[0] == kind for s in spans) for kind in pii.BASE_KINDS]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        want.append((row.doc_id, *counts, sha256(listed.encode()).hexdigest()))
    got = pii.personal_data_report(spark, data_dir(tables))
    assert got.columns == ["doc_id", *(f"n_{k}" for k in pii.BASE_KINDS), "base_sha256", "spans", "n_spans"]
    rows = got.collect()
    assert sorted(tuple(r[:6]) for r in rows) == sorted(want)
    assert all(r.n_spans == len([s for s in r.spans.split(",") if s]) for r in rows)


@pytest.mark.parametrize("tables", TABLES)
def test_archive_round_trip(spark, tables):
    payloads = {r.page_id: (r.html or "").encode() for r in rows_of(spark, tables, "pages")}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    want = {}
    for page, data in payloads.items():
        original = first[data] if len(data) >= 100 else page
        kind = ("response", None) if original == page else ("revisit", original)
        want[page] = (len(data), sha256(data).hexdigest(), *kind)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = warc.archive_round_trip(spark, data_dir(tables)).select(*columns).collect()
    assert {r.page_id: tuple(r[1:]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("tables", TABLES)
def test_document_shards(spark, tables):
    sizes = sorted((r.doc_id, len((r.text or "").encode()) + 1) for r in rows_of(spark, tables, "documents"))
    got = sharding.document_shards(spark, data_dir(tables)).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sizes
    assert {r.law for r in got} == {"bytes"} and all(0 <= r.shard < 16 and r.grown_shard is None for r in got)
    slots = {r.slot for r in got}
    assert slots == set(range(len(slots)))


@pytest.mark.parametrize("tables", TABLES)
def test_document_toxicity(spark, tables):
    got = toxicity.document_toxicity(spark, data_dir(tables)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in rows_of(spark, tables, "documents"))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
