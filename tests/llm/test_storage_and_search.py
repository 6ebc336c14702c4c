"""Web archives, shards, neighbours, and the whole pipeline. All pages and vectors are made up."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from medallion.llm import neighbours, sharding, warc
from medallion.llm.tables import read_table
from medallion.sources.workspace import fresh_root


def test_archive_round_trip_in_small_ranges(spark):
    copied = "<p>copied é</p>" * 20
    rows = [(k, f"http://a.example/{k} %", f"<p>{k}</p>" * (k * 7)) for k in range(40)]
    rows += [(50, None, copied), (45, "u\nv", copied), (60, "w", copied), (70, "x", None), (71, "y", "short"), (72, "y", "short")]
    rows += [(80, "big", os.urandom(300_000).hex()), (None, "no id", "page")]
    path = fresh_root(spark, "archive-test")
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archive(pages.repartition(3), path)
    for size in (500, 32 << 20):
        got = {r.page_id: r for r in warc.read_archive(spark, path, range_bytes=size).collect()}
        assert len(got) == len(rows)
        for page_id, url, html in rows:
            data, row = (html or "").encode(), got[None if page_id is None else str(page_id)]
            assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
            revisit = page_id in (50, 60)
            assert (row.record_type, row.refers_to) == (("revisit", "45") if revisit else ("response", None))
            assert revisit or bytes(row.payload) == data
    read = warc.read_archive(spark, path, range_bytes=3000).groupBy(F.spark_partition_id()).count()
    assert read.count() >= 3


def test_shards_are_even_and_rebalancing_moves_little(spark):
    rows = [(k, "x" * (k % 97 * 10), k) for k in range(3000)] + [(None, None, 0), (5, "same", 0), (5, "same", 0)]
    df, path = spark.createDataFrame(rows, "doc_id long, text string, shard int"), fresh_root(spark, "map")
    placed = sharding.shard_records(df, path, shards=16).collect()
    sizes, positions = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        positions[r.shard].append(r.position)
    assert len(placed) == len(rows) and len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) < 2000
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    shard_of = {r.slot: r.shard for r in placed}
    grown = sharding.shard_records(df, path, shards=17).collect()
    assert sum(r.size for r in grown if shard_of[r.slot] != r.shard) < sum(sizes.values()) / 10
    assert sharding.shard_records(df.limit(0), fresh_root(spark, "map")).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[99]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3003, [None] * 8), (None, [1.0] * 8), (3020, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, shard int")
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20, shard_rows=900).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.id)
    assert got.keys() == set(range(0, 3000, 20))
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(3000), -scores)).tolist() if k != query]
        assert found == order[:20]


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 4))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors) for _ in range(30 if k < 20 else 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.id)
    for query in range(0, 200, 20):
        order = np.argsort(-(vectors * vectors[query]).sum(axis=1))
        assert got[query] == order[order != query][:20].tolist()


def test_ties_of_different_vectors_go_to_the_smaller_id():
    rng = np.random.default_rng(3)
    for step in (1.0, 0.1):
        vectors = np.unique(rng.integers(0, 3, (3000, 8)), axis=0) * step
        ids = rng.permutation(len(vectors))
        shard = neighbours.Shard(ids, vectors, np.sqrt((vectors**2).sum(axis=1).max()), k=20, relax=1.0)
        query_ids, found, _ = shard.search(ids[:50], vectors[:50])
        for query, vector in zip(ids[:50], vectors[:50]):
            order = np.lexsort((ids, -(vectors * vector).sum(axis=1)))
            assert found[query_ids == query].tolist() == [k for k in ids[order] if k != query][:20]


def test_pipeline_stages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, tables, "documents")
    out = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "token_ids", "n_tokens", "text"} <= set(out.columns)
    assert 0.5 * docs.count() < out.count() < docs.count()
