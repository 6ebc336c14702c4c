"""Gold that is kept current by merging dates equals Gold that is built anew. All rows are made up."""

from __future__ import annotations

import random

import pytest

from medallion.operators.history import latest_landing
from medallion.plans import incremental, sales
from medallion.plans.batch import Inputs
from medallion.sources.lake import read_layer
from medallion.sources.tables import GOLD
from medallion.sources.workspace import fresh_root
from tests import sample
from tests.helpers import as_multiset, spark_rows

DATES = ["2026-09-25", "2026-09-26", "2026-09-27"]


def resent_lines(spark) -> Inputs:
    """Order lines of three dates, many of them sent again with other quantities, some rejected."""
    rng = random.Random(1)
    orders, customers, products = [], [], []
    for d in DATES:
        lines = [
            (rng.choice(["P1", "P2", "P3", "P4", None]), f"C00{rng.randint(1, 6)}", rng.choice(["PR001", "PR003", "PR004", "PR777", None]),
             rng.choice(["1", "2", "0", "x"]), d)
            for _ in range(12)
        ]
        orders += sample.orders_rows(lines, d)
        customers += [(*c, d) for c in [*sample.CUSTOMERS, sample.CUSTOMERS[0]]]
        products += [(*p, d) for p in sample.PRODUCTS]
    return Inputs(
        spark.createDataFrame(orders, sample.ORDER_DDL),
        spark.createDataFrame(customers, sample.CUSTOMER_DDL),
        spark.createDataFrame(products, sample.PRODUCT_DDL),
    )


def rebuilt(inputs, dates):
    orders = inputs.orders.where(inputs.orders.ingest_date.isin(dates)).coalesce(1)
    latest = latest_landing(orders.limit(0), orders, ["pedido_id", "product_id"], "ingest_date")
    return as_multiset(spark_rows(sales.build_gold(sales.build_silver(latest, inputs.customers, inputs.products)))[1])


def stored(spark, root):
    return as_multiset(spark_rows(read_layer(spark, GOLD, root).select(*sales.GOLD_COLUMNS))[1])


def test_merges_in_any_order_and_after_stops_equal_a_rebuild(spark, monkeypatch):
    inputs, root = resent_lines(spark), fresh_root(spark, "merged")
    order = [DATES[2], DATES[0], DATES[1]]
    incremental.merge_date(spark, inputs, root, order[0])
    assert stored(spark, root) == rebuilt(inputs, order[:1])
    for stopped in ("append_log", "replace_partitions"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(incremental, stopped, lambda *args: (_ for _ in ()).throw(InterruptedError()))
            incremental.merge_date(spark, inputs, root, order[1])
    incremental.merge_date(spark, inputs, root, order[0])
    assert stored(spark, root) == rebuilt(inputs, order[:2])
    incremental.merge_date(spark, inputs, root, order[2])
    incremental.merge_date(spark, inputs, root, order[1])
    assert stored(spark, root) == rebuilt(inputs, order)


def test_a_merge_stores_each_line_once_and_sums_gold_from_group_changes(spark):
    """Sold lines need no second row, and Gold is renewed without the stored lines of earlier dates."""
    inputs, root = sample.inputs(spark, date=DATES[0]), fresh_root(spark, "merged")
    incremental.merge_date(spark, inputs, root, DATES[0])
    lines = spark.read.parquet(f"{root}/_state/gold_lines")
    assert lines.count() == lines.select("pedido_id", "product_id").distinct().count() == len(sample.ORDERS)
    groups = spark.read.parquet(f"{root}/_state/gold_groups")
    assert {(r.uf, r.categoria, r.quantidade, r.pedidos) for r in groups.collect()} == {
        (uf, category, units, orders) for uf, category, units, _, orders, _ in sample.GOLD_BY_REVENUE
    }
