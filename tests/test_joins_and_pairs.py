"""As-of joins and pair counts against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from medallion.operators.asof import join_as_of
from medallion.operators.fuzzy import nearest_keys
from medallion.operators.pairs import count_pairs
from tests.test_corrections import settings


def test_each_fact_meets_the_latest_earlier_version(spark):
    rng = random.Random(1)
    versions = {(rng.choice("abc"), rng.randint(1, 30)): rng.choice([None, 1.5, 2.5]) for _ in range(25)}
    facts = [(rng.choice(["a", "b", "c", "d", None]), rng.choice([None, *range(35)]), k % 90) for k in range(400)]
    want = Counter()
    for key, day, fact in facts:
        known = [since for k, since in versions if k == key and day is not None and since <= day]
        if known:
            want[key, day, fact, versions[key, max(known)]] += 1
    v = spark.createDataFrame([(*k, price) for k, price in versions.items()], "key string, since int, price double")
    f = spark.createDataFrame(facts, "key string, day int, fact int")
    got = join_as_of(f, v, ["key"], "day", "since", ["price"])
    assert got.columns == ["key", "day", "fact", "price"]
    assert Counter(map(tuple, got.collect())) == want


def test_facts_of_a_hot_key_are_split_over_tasks(spark):
    facts = spark.range(0, 200_000, 1, 8).selectExpr("'hot' AS key", "int(id % 2) AS day", "uuid() AS line")
    versions = spark.createDataFrame([("hot", 0, 1.0), ("hot", 1, 2.0)], "key string, since int, price double")
    with settings(
        spark,
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="200k",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="200k",
        spark__sql__adaptive__skewJoin__skewedPartitionFactor="1.5",
    ):
        joined = join_as_of(facts, versions, ["key"], "day", "since", ["price"])
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block_items", [500, 3])
def test_pairs_of_small_and_large_baskets(spark, block_items):
    rng = random.Random(2)
    baskets = {k: set(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.choice([0, 1, 2, 4, 20]))) for k in range(60)}
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    rows = [(k, item) for k, items in baskets.items() for item in items] + [(None, "a"), (None, "b"), (0, None)]
    got = count_pairs(spark.createDataFrame(rows, "basket int, item string"), "basket", "item", block_items).collect()
    assert {(r.item_a, r.item_b): r.together for r in got} == want and len(got) == len(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[:], i
        for j, y in enumerate(b, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y))
    return row[-1]


def test_suggested_keys_are_the_nearest_of_all(spark):
    rng = random.Random(3)
    texts = lambda n: ["".join(rng.choices("aB1é😀 ", k=rng.randint(0, 6))) for _ in range(n)]
    known = set(texts(120))
    unknown = set(texts(120)) - known
    want = set()
    for key in unknown:
        near = {k: edits(key, k) for k in known}
        want |= {(key, k, n) for k, n in near.items() if n == min(near.values()) <= 2}
    frames = [spark.createDataFrame([(k,) for k in [*keys, *list(keys)[:9], None]], "k string") for keys in (unknown, known)]
    got = list(map(tuple, nearest_keys(*frames).collect()))
    assert set(got) == want and len(got) == len(want)
