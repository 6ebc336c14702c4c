"""Hot keys in the snapshot joins, repeated merges, and reruns with corrected snapshots."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import pytest

from medallion.jobs import history, inputs
from medallion.operators.history import latest_landing
from medallion.operators.snapshot import join_snapshot
from medallion.plans import batch, partner
from medallion.plans.corrections import corrected, gold_changes, reprocess_quarantine
from medallion.plans.privacy import erase_names
from medallion.sources import replace
from medallion.sources.lake import read_layer
from medallion.sources.tables import ALL_TABLES, CUSTOMERS_RAW, GOLD, SILVER
from medallion.sources.workspace import fresh_root
from tests import sample
from tests.conftest import data_dir
from tests.helpers import as_multiset, spark_rows


@contextmanager
def settings(spark, **values):
    names = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_hot_key_is_split_over_several_tasks(spark):
    facts = spark.range(0, 200_000, 1, 8).selectExpr(
        "'2026-03-09' AS d", "if(id % 3 = 0, 'hot', concat('c', id % 500)) AS k", "uuid() AS line"
    )
    snapshot = spark.range(500).selectExpr("'2026-03-09' AS d", "if(id = 0, 'hot', concat('c', id)) AS k", "id AS name")
    with settings(
        spark,
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="200k",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="200k",
        spark__sql__adaptive__skewJoin__skewedPartitionFactor="1.5",
    ):
        joined = join_snapshot(facts, snapshot, ["d", "k"], "copy")
        assert joined.columns == ["d", "k", "line", "name", "copy"]
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_merging_a_landing_again_changes_nothing(spark):
    tables = data_dir("odd")
    current = history.order_lines_latest(spark, tables)
    orders = inputs.orders(spark, tables)
    last = orders.selectExpr("max(ingest_date)").first()[0]
    again = latest_landing(current, orders.where(orders.ingest_date == last), ["pedido_id", "product_id"], "ingest_date")
    assert as_multiset(spark_rows(again)[1]) == as_multiset(spark_rows(current.select(*again.columns))[1])


def test_a_corrected_snapshot_replaces_its_whole_date(spark):
    old = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a")], "ingest_date string, k string")
    new = spark.createDataFrame([("c", "1")], "k string, ingest_date string")
    assert sorted(map(tuple, corrected(old, new).collect())) == [("1", "c"), ("2", "a")]


def test_gold_changes_name_new_removed_and_changed_groups(spark):
    schema = (
        "data string, uf string, categoria string, quantidade_total long, valor_total_vendas double, "
        "qtd_pedidos long, ticket_medio double"
    )
    before = [("1", "MG", "x", 1, 2.0, 1, 2.0), ("1", "SP", "x", 1, 2.0, 0, None), ("1", "PE", "x", 1, 2.0, 1, 2.0)]
    after = [("1", "MG", "x", 2, 2.0, 1, 2.0), ("1", "SP", "x", 1, 2.0, 0, None), ("1", " pe", "x", 1, 2.0, 1, 2.0)]
    found = gold_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert {(r.uf, r.mudanca) for r in found.collect()} == {("MG", "alterada"), ("PE", "removida"), (" pe", "nova")}


def stored_layers(spark, root):
    """All rows of the layers that a correction or an erasure may change."""
    return {spec.name: as_multiset(spark_rows(read_layer(spark, spec, root))[1]) for spec in ALL_TABLES}


def stop_at(monkeypatch, name, call):
    """Make a function of the replacing module fail at its ``call``-th call, as if the run was stopped there."""
    calls, function = [], getattr(replace, name)

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise InterruptedError
        return function(*args, **kwargs)

    monkeypatch.setattr(replace, name, failing)


@pytest.mark.parametrize("stopped", [("append_log", 1), ("write_layer", 2), ("append_log", 3)])
def test_a_stopped_correction_is_finished_by_the_next_run(spark, monkeypatch, stopped):
    renewed = sample.inputs(spark, customers=[*sample.CUSTOMERS, ("C777", "Sorveteria Ipe", "PA")])
    products, roots = renewed.products.limit(0), [fresh_root(spark, "stopped"), fresh_root(spark, "whole")]
    for root in roots:
        batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE)
    reprocess_quarantine(spark, roots[1], renewed.customers, products)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_at(patch, *stopped)
        reprocess_quarantine(spark, roots[0], renewed.customers, products)
    reprocess_quarantine(spark, roots[0], renewed.customers, products)
    assert stored_layers(spark, roots[0]) == stored_layers(spark, roots[1])


def test_erased_names_are_in_no_stored_file(spark, monkeypatch):
    root, other, ids = fresh_root(spark, "erased"), "2026-09-26", ["C001", "C005", "unknown"]
    customers = [*sample.CUSTOMERS, ("C009", "Padaria Aurora", "BA"), ("C001", None, "BA")]
    batch.run_daily_batch(spark, sample.inputs(spark, customers), root, sample.DATE, fail_on_divergence=False)
    batch.run_daily_batch(spark, sample.inputs(spark, sample.CUSTOMERS[1:4], orders=sample.ORDERS[3:4], date=other), root, other)
    before, files = stored_layers(spark, root), {r[0] for r in read_layer(spark, SILVER, root, [other], True).select("file_path").collect()}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_at(patch, "write_layer", 2)
        erase_names(spark, root, ids)
    want = {("raw_clientes", sample.DATE, 3), ("silver", sample.DATE, 6)}
    for _ in range(2):
        assert {tuple(r) for r in erase_names(spark, root, ids).collect()} == want
    place = {spec.name: spec.full_schema.fieldNames() for spec in ALL_TABLES}
    for name, rows in before.items():
        if name in (CUSTOMERS_RAW.name, SILVER.name):
            i, n = place[name].index("cliente_id"), place[name].index("nome_cliente")
            changed = Counter()
            for row, count in rows.items():
                changed[(*row[:n], None if row[i] in ids else row[n], *row[n + 1 :])] += count
            before[name] = changed
    assert stored_layers(spark, root) == before
    assert {r[0] for r in read_layer(spark, SILVER, root, [other], True).select("file_path").collect()} == files
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    assert paths.where("length > 0 and contains(decode(content, 'ISO-8859-1'), 'Hotel Igarape')").count() == 0


# A partner file as its sender might write it, with a malformed line and a rejected order. Made up for the test.
PARTNER_LINES = [
    "pedido_id,cliente_id,product_id,quantidade,data_pedido",
    "P001,C001,PR001,2,2026-09-23",
    "X1,C005,PR005,3,2026-09-24",
    "X2,C005,PR005,0,2026-09-24",
    "X3,C005,PR005",
    "",
]


def partner_lines(spark, name, lines=PARTNER_LINES):
    path = f"landing/ingest_date={sample.DATE}/{name}.csv"
    return spark.createDataFrame([(path, k, line) for k, line in enumerate(lines, 1)], "path string, line_no long, line string")


def test_each_partner_file_is_loaded_once(spark, monkeypatch):
    root, inputs_ = fresh_root(spark, "partners"), sample.inputs(spark)
    batch.run_daily_batch(spark, inputs_, root, sample.DATE)
    one, two = partner_lines(spark, "one"), partner_lines(spark, "two", PARTNER_LINES[:1] + PARTNER_LINES[2:3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # Stopped between the landing of its rows and the entry in the ledger.
        patch.setattr(partner, "summarize_files", lambda lines: (_ for _ in ()).throw(InterruptedError()))
        batch.load_partner_orders(spark, inputs_, one, root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch, "run_batch", lambda *args: (_ for _ in ()).throw(InterruptedError()))
        batch.load_partner_orders(spark, inputs_, one, root)
    assert [tuple(r) for r in batch.load_partner_orders(spark, inputs_, one, root).collect()] == [(sample.DATE, 20, 12, 8, 7, "OK")]
    assert batch.load_partner_orders(spark, inputs_, one, root).count() == 0
    assert [r["total_raw"] for r in batch.load_partner_orders(spark, inputs_, one.union(two), root).collect()] == [21]
    # A plain rerun of the date keeps the partner orders.
    assert [r["total_validos"] for r in batch.run_daily_batch(spark, inputs_, root, sample.DATE).collect()] == [13]
    gold = {(r.uf, r.categoria): tuple(r)[2:6] for r in read_layer(spark, GOLD, root).collect()}
    assert gold["BA", "Mercearia"] == (9, 257.5, 2, 128.75)
    assert gold["PA", "Mercearia"] == (6, 67.5, 1, 67.5)
    assert [tuple(r)[1:3] for r in partner.malformed_lines(spark, root).collect()] == [(5, "X3,C005,PR005")]
