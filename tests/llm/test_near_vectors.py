"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from medallion.llm import near_vectors
from medallion.llm.tables import salted_lookup, stored


def by_all_pairs(rows, least=0.93):
    """[(id, links, component)] in the order of ``rows`` of (id, vector, part)."""
    def fit(row):
        i, v, part = row
        return None not in (i, v, part) and None not in v and np.isfinite(v).all() and np.any(v)

    units = [np.array(v, float) / np.linalg.norm(v) if fit((i, v, p)) else None for i, v, p in rows]
    near = defaultdict(set)
    places = defaultdict(list)
    for k, (_, v, part) in enumerate(rows):
        if units[k] is not None:
            places[part, len(v)].append(k)
    for at in places.values():
        block = np.stack([units[k] for k in at])
        for x, y in zip(*np.nonzero(block @ block.T >= least)):
            if x != y:
                near[at[x]].add(at[y])
    groups = {}
    for k in range(len(rows)):
        if k in groups:
            continue
        reached, new = {k}, [k]
        while new:
            new = [j for j in near[new.pop()] if j not in reached and not reached.add(j)] + new
        smallest = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        groups.update(dict.fromkeys(reached, smallest))
    return [(i, len(near[k]), groups[k]) for k, (i, _, _) in enumerate(rows)]


def check(spark, rows):
    df = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, embedding array<double>, label int, part string")
    got = near_vectors.near_duplicate_vectors(df).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(by_all_pairs(rows), key=key)


@pytest.mark.parametrize("interval_values", [near_vectors.INTERVAL_VALUES, 64])
def test_links_equal_all_pairs(spark, monkeypatch, interval_values):
    monkeypatch.setattr(near_vectors, "INTERVAL_VALUES", interval_values)
    monkeypatch.setattr(near_vectors, "LEAF", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 12))
    rows = [(k, (centres[k % 40] + rng.normal(size=12) * 0.25).tolist(), k % 3) for k in range(600)]
    chain = [(1000 + k, [float(np.cos(k / 4)), float(np.sin(k / 4))] + [0.0] * 10, 0) for k in range(25)]
    copies = [(2000 - k, rows[5][1], rows[5][2]) for k in range(50)]
    check(spark, rows + chain + copies)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [2.0, -0.0], 1), (3, [1.0, 0.0], None),
        (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1), (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1),
        (None, [1.0, 0.0], 1), (10, [1.0, 0.0, 0.0], 1), (11, [1e200, 0.0], 1), (12, [1e-200, 1e-201], 2), (0, [3.0], 5),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, near_vectors.near_duplicate_vectors(df).collect()), key=str)
    alone = [(0, 0, 0), (3, 0, 3), (None, 0, None), *((k, 0, k) for k in (4, 5, 6, 7, 8, 9, 10, 12)), (1, 0, 1)]
    assert got == sorted([*alone, (1, 3, 1), (1, 3, 1), (2, 3, 1), (11, 3, 1)], key=str)
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_registered_columns(spark, sf01, odd):
    for tables in (sf01, odd):
        table = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label")
        want = [(i, n, c, i == c) for i, n, c in by_all_pairs(list(map(tuple, table.collect())))]
        df = near_vectors.near_duplicate_embeddings(spark, tables)
        assert df.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
        assert sorted(map(tuple, df.collect())) == sorted(want)


def test_lookups_that_only_look_small_are_not_broadcast(spark):
    lookup = stored(spark.range(200_000).select("id", F.col("id").alias("component")), "lookup")
    found = salted_lookup(spark.range(50_000, 250_000), lookup, "id", F.col("id"))
    # As repeated, the lookup takes over 50 MB in memory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert found.agg(F.count("*"), F.sum("component")).first() == (200_000, sum(range(50_000, 200_000)))
