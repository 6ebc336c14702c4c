"""Estimated counts and quantiles stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from medallion.jobs import approx
from medallion.jobs.oracle_sql import SILVER_SQL, metrics_sql
from tests.conftest import data_dir
from tests.helpers import duck_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_orders_per_group(spark, tables):
    d = data_dir(tables)
    est = {(r.data, r.uf, r.categoria): r for r in approx.approx_distinct_orders_by_group(spark, d).collect()}
    _, exact = duck_rows(f"WITH silver AS ({SILVER_SQL}) {metrics_sql(['data', 'uf', 'categoria'])}", d)
    assert len(est) == len(exact)
    for data, uf, cat, qty, _, n, _ in exact:
        r = est[(data, uf, cat)]
        assert r.quantidade_total == qty
        assert r.qtd_pedidos_aprox == n if n <= 10 else abs(r.qtd_pedidos_aprox - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_customers_per_date(spark, tables):
    d = data_dir(tables)
    est = {r.ingest_date: r for r in approx.approx_distinct_customers_by_date(spark, d).collect()}
    _, exact = duck_rows("SELECT ingest_date, COUNT(*), COUNT(DISTINCT cliente_id) FROM pedidos_raw GROUP BY 1", d)
    for day, n, k in exact:
        assert est[day].linhas == n and abs(est[day].clientes_aprox - k) <= 0.03 * k


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_order_value_quantiles(spark, tables):
    d = data_dir(tables)
    est = {r.uf: r for r in approx.approx_order_value_quantiles(spark, d).collect()}
    _, vals = duck_rows(
        f"WITH silver AS ({SILVER_SQL}) SELECT uf, "
        "COALESCE(CAST(SUM(CAST(valor_total AS DECIMAL(18,2))) AS DOUBLE), 0) FROM silver "
        "WHERE uf IS NOT NULL AND pedido_id IS NOT NULL GROUP BY uf, pedido_id",
        d,
    )
    by_uf: dict = {}
    for uf, v in vals:
        by_uf.setdefault(uf, []).append(v)
    assert set(by_uf) == set(est)
    for uf, vs in by_uf.items():
        vs.sort()
        n = len(vs)
        r = est[uf]
        assert r.pedidos == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got <= vs[hi - 1]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_customers(spark, tables):
    d = data_dir(tables)
    got = {r.cliente_id: r.linhas_aprox for r in approx.approx_heavy_customers(spark, d).collect()}
    _, exact = duck_rows(
        "SELECT cliente_id, COUNT(*), (SELECT COUNT(*) FROM pedidos_raw) FROM pedidos_raw "
        "WHERE cliente_id IS NOT NULL GROUP BY 1",
        d,
    )
    for key, n, total in exact:
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - n) <= 0.001 * total
