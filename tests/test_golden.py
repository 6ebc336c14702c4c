"""The sample batch through real files: every layer, the audits and the gate."""

from __future__ import annotations

import os

import pytest

from medallion.plans import batch
from medallion.sources import catalog
from medallion.sources.lake import read_layer
from medallion.sources.tables import  QUARANTINE, SILVER
from medallion.sources.workspace import fresh_database_name, fresh_root
from tests import sample


@pytest.fixture(scope="module")
def golden(spark):
    root = fresh_root(spark, "golden")
    db = fresh_database_name("golden")
    report = batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE, db)
    return root, db, report


def test_report_row(golden):
    _, _, report = golden
    assert [tuple(r) for r in report.collect()] == [(sample.DATE, 17, 10, 7, 6, "OK")]


def test_quarantine_has_every_reason(spark, golden):
    root, _, _ = golden
    got = {r.pedido_id: r.motivo_rejeicao for r in read_layer(spark, QUARANTINE, root).collect()}
    assert got == sample.REASONS


def test_silver_totals(spark, golden):
    root, _, _ = golden
    rows = read_layer(spark, SILVER, root).collect()
    assert len(rows) == 10
    totals = {r.pedido_id: r.valor_total for r in rows}
    assert totals["P001"] == 127.5 and totals["P010"] == 96.4 and totals["P009"] == 54.0
    assert [f.name for f in read_layer(spark, SILVER, root).schema.fields] == SILVER.full_schema.fieldNames()


def test_catalog_lists_the_date(spark, golden):
    _, db, _ = golden
    parts = {(r.tabela, r.particao) for r in catalog.partitions(spark, db).collect()}
    assert ("fato_vendas", sample.DATE) in parts and ("pedidos_raw", sample.DATE) in parts
    assert len(parts) == 6


def test_bad_date_is_refused_before_writing(spark):
    root = fresh_root(spark, "bad")
    with pytest.raises(ValueError):
        batch.run_daily_batch(spark, sample.inputs(spark), root, "2026-9-25")
    assert not os.path.exists(root.replace("file:", ""))
