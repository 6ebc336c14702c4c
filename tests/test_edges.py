"""Edge cases of the batch: reruns, empty layers, dirty values and text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medallion.plans import batch, sales
from medallion.sources import catalog, lake
from medallion.sources.lake import read_layer, write_layer
from medallion.sources.tables import ALL_TABLES, CUSTOMERS_RAW, GOLD, QUARANTINE, SILVER
from medallion.sources.workspace import fresh_database_name, fresh_root
from tests import sample

OTHER = "2026-09-26"


def _counts(spark, root, spec):
    return {r[0]: r[1] for r in read_layer(spark, spec, root).groupBy(spec.partition_col).count().collect()}


def test_rerun_without_rejects_empties_quarantine_and_keeps_other_dates(spark):
    root = fresh_root(spark, "rerun")
    batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE)
    batch.run_daily_batch(spark, sample.inputs(spark, date=OTHER), root, OTHER)
    good = [o for o in sample.ORDERS if o[0] not in sample.REASONS]
    batch.run_daily_batch(spark, sample.inputs(spark, orders=good), root, sample.DATE)
    q = _counts(spark, root, QUARANTINE)
    assert q.get(sample.DATE, 0) == 0 and q[OTHER] == 7
    assert _counts(spark, root, SILVER) == {sample.DATE: 10, OTHER: 10}


def test_many_lines_are_stored_the_same_but_moved_once(spark, monkeypatch):
    """They meet the customers in a shuffle, and neither the products nor the writes move them again."""
    days = [sample.inputs(spark, date=d) for d in (sample.DATE, OTHER)]
    both = batch.Inputs(*(getattr(days[0], t).union(getattr(days[1], t)) for t in ("orders", "customers", "products")))
    roots = [fresh_root(spark, "few"), fresh_root(spark, "many")]
    batch.backfill(spark, both, roots[0])
    for module in (batch, lake):
        monkeypatch.setattr(module, "LARGE_WRITE_ROWS", 4)
    groups = []
    batch.run_batch(spark, both, roots[1], after_write=groups.append)
    assert groups == ["raw", "quarantine", "silver", "quarantine", "silver", "gold"]
    for spec in ALL_TABLES:
        few, many = (sorted(map(str, read_layer(spark, spec, root).collect())) for root in roots)
        assert few == many and few
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = batch._match(batch.read_raw(spark, roots[1], [OTHER]), 17)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") == 1


def test_all_invalid_gives_empty_layers_with_schema(spark):
    root = fresh_root(spark, "invalid")
    bad = [(o[0], o[1], o[2], "0", o[4]) for o in sample.ORDERS]
    report = batch.run_daily_batch(spark, sample.inputs(spark, orders=bad), root, sample.DATE)
    assert [tuple(r) for r in report.collect()] == [(sample.DATE, 17, 0, 17, 0, "OK")]
    silver = read_layer(spark, SILVER, root)
    assert silver.count() == 0 and silver.columns == SILVER.full_schema.fieldNames()
    assert read_layer(spark, GOLD, root).count() == 0


def test_dirty_quantities(spark):
    texts = [None, "abc", "0.5", "1.9", "2.0", " 4 ", "", "1e2"]
    orders = [(f"Q{i}", "C001", "PR001", t, "2026-09-20") for i, t in enumerate(texts)]
    tagged = sales.validate_orders(*_triple(sample.inputs(spark, orders=orders)))
    got = {r.pedido_id: (r.quantidade, r.quantidade_num, r.motivo_rejeicao) for r in tagged.collect()}
    for i, t in enumerate(texts):
        if t in ("2.0", " 4 ", "1e2"):
            assert got[f"Q{i}"][2] is None and got[f"Q{i}"][0] == t
        else:
            assert got[f"Q{i}"][2] == "quantidade invalida"


def test_rerun_without_valid_lines_leaves_no_old_rows(spark):
    root = fresh_root(spark, "emptied")
    batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE)
    batch.run_daily_batch(spark, sample.inputs(spark, date=OTHER), root, OTHER)
    bad = [(o[0], o[1], o[2], "0", o[4]) for o in sample.ORDERS]
    report = batch.run_daily_batch(spark, sample.inputs(spark, orders=bad), root, sample.DATE)
    assert [tuple(r) for r in report.collect()] == [(sample.DATE, 17, 0, 17, 0, "OK")]
    assert _counts(spark, root, SILVER) == {OTHER: 10}
    assert _counts(spark, root, GOLD) == {OTHER: 6}


def _triple(inputs):
    return inputs.orders, inputs.customers, inputs.products


def test_null_keys_and_null_attributes(spark):
    customers = sample.CUSTOMERS + [(None, "Sem id", "SP"), ("C007", "Sem uf", None)]
    products = sample.PRODUCTS + [("PR006", "Sem preco", "Escritorio", None)]
    orders = [
        ("N1", None, "PR001", "1", "2026-09-20"),
        ("N2", "C007", "PR001", "2", "2026-09-20"),
        ("N3", "C001", "PR006", "3", "2026-09-20"),
    ]
    inp = sample.inputs(spark, customers=customers, products=products, orders=orders)
    tagged = {r.pedido_id: r.motivo_rejeicao for r in sales.validate_orders(*_triple(inp)).collect()}
    assert tagged == {"N1": "cliente_id inexistente", "N2": None, "N3": None}
    silver = sales.build_silver(*_triple(inp))
    rows = {r.pedido_id: r for r in silver.collect()}
    assert rows["N3"].valor_total is None and rows["N2"].uf is None
    gold = {(r.uf, r.categoria): r for r in sales.build_gold(silver).collect()}
    assert (None, "Mercearia") not in gold
    assert gold[("BA", "Escritorio")].valor_total_vendas == 0.0


def test_two_lines_of_one_order_count_once(spark):
    products = sample.PRODUCTS + [("PR010", "A", "Escritorio", 10.0), ("PR011", "B", "Escritorio", 30.0)]
    orders = [("X1", "C001", "PR010", "1", "2026-09-20"), ("X1", "C001", "PR011", "1", "2026-09-20")]
    inp = sample.inputs(spark, products=products, orders=orders)
    gold = sales.build_gold(sales.build_silver(*_triple(inp))).collect()
    assert [(r.qtd_pedidos, r.valor_total_vendas, r.ticket_medio) for r in gold] == [(1, 40.0, 40.0)]


def test_gold_does_not_depend_on_partitioning(spark):
    inp = sample.inputs(spark)
    silver = sales.build_silver(*_triple(inp))
    one = sorted(tuple(r) for r in sales.build_gold(silver.coalesce(1)).collect())
    many = sorted(tuple(r) for r in sales.build_gold(silver.repartition(16)).collect())
    assert one == many


def test_raw_csv_keeps_dirty_text(spark):
    # Made-up customer names with the characters a CSV round trip can break.
    names = [' a,"b" \\ ção ', "", "  lead", "trail  ", "x" * 5000, "NA", "007", 'only "quotes"']
    rows = [(f"C{i}", n, "SP", sample.DATE) for i, n in enumerate(names)] + [("NA", None, None, sample.DATE)]
    df = spark.createDataFrame(rows, sample.CUSTOMER_DDL)
    root = fresh_root(spark, "csv")
    write_layer(df, CUSTOMERS_RAW, root)
    back = sorted(tuple(r) for r in read_layer(spark, CUSTOMERS_RAW, root).collect())
    assert back == sorted(rows)


def test_partition_written_after_registration_appears_after_repair(spark):
    root = fresh_root(spark, "late")
    db = fresh_database_name("late")
    batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE)
    catalog.register_tables(spark, root, db)
    catalog.register_tables(spark, root, db)
    batch.run_daily_batch(spark, sample.inputs(spark, date=OTHER), root, OTHER)
    silver = catalog.table(spark, db, SILVER)
    assert silver.where(F.col("data") == OTHER).count() == 0
    catalog.rediscover_partitions(spark, db)
    assert catalog.table(spark, db, SILVER).where(F.col("data") == OTHER).count() == 10


def test_resumed_backfill_skips_finished_dates(spark):
    both = sample.inputs(spark)
    other = sample.inputs(spark, date=OTHER)
    inp = batch.Inputs(
        both.orders.unionByName(other.orders),
        both.customers.unionByName(other.customers),
        both.products.unionByName(other.products),
    )
    root = fresh_root(spark, "resume")
    batch.run_daily_batch(spark, inp, root, sample.DATE)
    report = batch.backfill(spark, inp, root, resume=True)
    assert sorted(tuple(r) for r in report.collect()) == [
        (sample.DATE, 17, 10, 7, 6, "OK"),
        (OTHER, 17, 10, 7, 6, "OK"),
    ]


def test_stopped_run_is_not_counted_as_finished(spark):
    root = fresh_root(spark, "stop")
    inp = sample.inputs(spark)
    batch.run_daily_batch(spark, inp, root, sample.DATE)

    def stop(layer):
        if layer == "quarantine":
            raise batch.StopRequested(layer)

    with pytest.raises(batch.StopRequested):
        batch.run_daily_batch(spark, inp, root, sample.DATE, after_write=stop)
    assert batch.finished_runs(spark, root).count() == 0
    batch.run_daily_batch(spark, inp, root, sample.DATE)
    assert _counts(spark, root, SILVER) == {sample.DATE: 10}
    assert batch.finished_runs(spark, root).count() == 1


def test_a_run_registers_only_the_dates_it_wrote(spark):
    root, database = fresh_root(spark, "written"), fresh_database_name("written")
    third = "2026-09-27"
    batch.run_daily_batch(spark, sample.inputs(spark), root, sample.DATE, database)
    batch.run_daily_batch(spark, sample.inputs(spark, date=OTHER), root, OTHER)
    batch.run_daily_batch(spark, sample.inputs(spark, date=third), root, third, database)
    seen = catalog.partitions(spark, database).groupBy("tabela").agg(F.sort_array(F.collect_list("particao")).alias("d"))
    assert {tuple(r.d) for r in seen.collect()} == {(sample.DATE, third)}
    assert catalog.table(spark, database, SILVER).where(F.col("data") == third).count() == 10
    catalog.rediscover_partitions(spark, database)
    assert catalog.table(spark, database, SILVER).where(F.col("data") == OTHER).count() == 10
