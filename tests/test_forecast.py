"""Forecasts against the days that follow, and against a flat forecast."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from medallion.jobs import inputs
from medallion.plans import sales
from medallion.plans.forecast import forecast_units


def test_forecast_beats_a_flat_one(spark, sf01):
    b = inputs.batch_inputs(spark, sf01)
    silver = sales.build_silver(b.orders, b.customers, b.products).select("data", "product_id", "quantidade").cache()
    until, sold = "2026-03-08", Counter()
    for r in silver.collect():
        sold[r.data, r.product_id] += r.quantidade
    known = {day for day, _ in sold if day <= until}
    products = {product for day, product in sold if day <= until}
    coming = [str(date.fromisoformat(until) + timedelta(k)) for k in range(1, 8)]
    got = {(r.data, r.product_id): r.quantidade_prevista for r in forecast_units(silver, until).collect()}
    assert got.keys() == {(day, product) for day in coming for product in products} and min(got.values()) >= 0
    flat = {p: sum(sold[day, p] for day in known) / len(known) for p in products}
    error = sum(abs(got[k] - sold[k]) for k in got)
    assert error <= 0.9 * sum(abs(flat[p] - sold[day, p]) for day, p in got)
    again = forecast_units(silver.where(silver.data <= until), until).collect()
    assert {(r.data, r.product_id): round(r.quantidade_prevista, 6) for r in again} == {k: round(v, 6) for k, v in got.items()}
    silver.unpersist()


def test_unseen_weekdays_and_no_sales(spark):
    df = spark.createDataFrame([("2026-03-02", "a", 4), ("2026-03-03", "a", 8), ("2026-03-04", "b", 9)], "data string, product_id string, quantidade long")
    got = forecast_units(df, "2026-03-02").collect()
    assert sorted((r.data, r.product_id, r.quantidade_prevista) for r in got) == [(f"2026-03-0{k}", "a", 4.0) for k in range(3, 10)]
    assert forecast_units(df, "2026-03-01").count() == 0
