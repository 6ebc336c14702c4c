"""Jobs that write the layers, and the audits that read them back.

Jobs that write put their layers in a fresh folder under the session's shared
checkpoint folder (see :mod:`medallion.sources.workspace`). The audit jobs read
the layers of one full backfill of the given tables, which is run once per
Spark application and tables folder and then shared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.jobs import inputs
from medallion.jobs.oracle_sql import GOLD_SQL, SILVER_SQL, TAGGED_ORDERS_SQL
from medallion.jobs.partner import INGEST_PARTNER_CSV_SQL
from medallion.plans import audit, batch, corrections, lookup, privacy, sales
from medallion.sources import catalog
from medallion.sources.lake import read_layer, write_layer
from medallion.sources.tables import (
    CUSTOMERS_RAW,
    GOLD,
    ORDERS_RAW,
    PRODUCTS_RAW,
    QUARANTINE,
    RAW_TABLES,
    SILVER,
)
from medallion.sources.workspace import fresh_database_name, fresh_root

# Ingestion date the audit jobs inspect unless another is passed.
AUDIT_DATE = "2026-03-09"

_LAKES: dict[tuple[str, tuple], tuple[str, str]] = {}
_INDEXES: dict[str, str] = {}


def _batch_inputs(spark: SparkSession, tables_dir: str) -> batch.Inputs:
    b = inputs.batch_inputs(spark, tables_dir)
    return batch.Inputs(b.orders, b.customers, b.products)


def _input_files(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, size and change time of every input file; file contents aren't read."""
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("pedidos_raw", "clientes_raw", "produtos_raw")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))


def backfilled_lake(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """(root, database) of a full backfill of the tables, registered in the catalog.

    It is made anew when any file of the input tables has changed.
    """
    key = (spark.sparkContext.applicationId, _input_files(spark, tables_dir))
    if key not in _LAKES:
        root = fresh_root(spark, "lake")
        database = fresh_database_name("medallion")
        batch.backfill(spark, _batch_inputs(spark, tables_dir), root, database, fail_on_divergence=False)
        _LAKES[key] = (root, database)
    return _LAKES[key]


def _database(spark: SparkSession, tables_dir: str) -> str:
    return backfilled_lake(spark, tables_dir)[1]


# --- layer builds -----------------------------------------------------------


def land_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three inputs as Raw CSV and count the rows read back per table and date."""
    root = fresh_root(spark, "raw")
    b = _batch_inputs(spark, tables_dir)
    for spec, df in ((CUSTOMERS_RAW, b.customers), (PRODUCTS_RAW, b.products), (ORDERS_RAW, b.orders)):
        write_layer(df, spec, root)
    names = {CUSTOMERS_RAW.name: "clientes", PRODUCTS_RAW.name: "produtos", ORDERS_RAW.name: "pedidos"}
    frames = [
        read_layer(spark, spec, root)
        .groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.lit(names[spec.name]).alias("tabela"), "ingest_date", "linhas")
        for spec in RAW_TABLES
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


LAND_RAW_CSV_SQL = """
SELECT 'clientes' AS tabela, ingest_date, COUNT(*) AS linhas FROM clientes_raw GROUP BY ingest_date
UNION ALL SELECT 'produtos', ingest_date, COUNT(*) FROM produtos_raw GROUP BY ingest_date
UNION ALL SELECT 'pedidos', ingest_date, COUNT(*) FROM pedidos_raw GROUP BY ingest_date
"""


def raw_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots landed as Raw CSV and read back with the declared schema."""
    root = fresh_root(spark, "raw")
    write_layer(inputs.customers(spark, tables_dir), CUSTOMERS_RAW, root)
    return read_layer(spark, CUSTOMERS_RAW, root)


RAW_CSV_ROUNDTRIP_SQL = "SELECT cliente_id, nome_cliente, uf, ingest_date FROM clientes_raw"


def build_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of every date and return it as stored."""
    root, _ = backfilled_lake(spark, tables_dir)
    return read_layer(spark, QUARANTINE, root)


BUILD_QUARANTINE_SQL = f"""
SELECT pedido_id, cliente_id, product_id, quantidade, data_pedido, motivo_rejeicao,
    ingest_date AS data
FROM ({TAGGED_ORDERS_SQL}) WHERE motivo_rejeicao IS NOT NULL
"""


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver for every date and return it as stored."""
    root, _ = backfilled_lake(spark, tables_dir)
    return read_layer(spark, SILVER, root)


BUILD_SILVER_SQL = SILVER_SQL


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Gold for every date and return it as stored, date first."""
    root, _ = backfilled_lake(spark, tables_dir)
    return read_layer(spark, GOLD, root).select(*sales.GOLD_COLUMNS)


BUILD_GOLD_SQL = GOLD_SQL


# --- batch runs ---------------------------------------------------------------


def run_daily_batch(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    """Run every layer for date ``d`` in a fresh folder; the report row.

    A divergent date still returns its report; :func:`medallion.plans.batch.run_daily_batch`
    raises instead, after writing.
    """
    root = fresh_root(spark, "daily")
    try:
        return batch.run_daily_batch(spark, _batch_inputs(spark, tables_dir), root, d, fresh_database_name("daily"))
    except batch.ReconciliationError as err:
        return err.report


def _report_sql(where: str) -> str:
    return f"""
WITH tagged AS ({TAGGED_ORDERS_SQL}), silver AS ({SILVER_SQL}),
gold AS ({GOLD_SQL}),
r AS (SELECT ingest_date AS data, COUNT(*) AS total_raw,
        COUNT(*) FILTER (WHERE motivo_rejeicao IS NOT NULL) AS total_rejeitados
      FROM tagged {where} GROUP BY ALL),
s AS (SELECT data, COUNT(*) AS total_validos FROM silver GROUP BY ALL),
g AS (SELECT data, COUNT(*) AS linhas_gold FROM gold GROUP BY ALL)
SELECT r.data, r.total_raw, COALESCE(s.total_validos, 0) AS total_validos,
    r.total_rejeitados, COALESCE(g.linhas_gold, 0) AS linhas_gold,
    CASE WHEN r.total_raw = COALESCE(s.total_validos, 0) + r.total_rejeitados
         THEN 'OK' ELSE 'DIVERGENCIA' END AS conciliacao
FROM r LEFT JOIN s USING (data) LEFT JOIN g USING (data)
"""


RUN_DAILY_BATCH_SQL = _report_sql(f"WHERE ingest_date = '{AUDIT_DATE}'")


def backfill_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every ingestion date in a fresh folder; one report row per date."""
    root = fresh_root(spark, "backfill")
    return batch.backfill(spark, _batch_inputs(spark, tables_dir), root, fail_on_divergence=False)


BACKFILL_ALL_DATES_SQL = _report_sql("")


def rerun_date(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    """Backfill, stop a rerun of ``d`` after its quarantine write, rerun ``d``; stored counts."""
    root = fresh_root(spark, "rerun")
    b = _batch_inputs(spark, tables_dir)
    batch.backfill(spark, b, root, fail_on_divergence=False)

    def stop_after_quarantine(layer: str) -> None:
        if layer == "quarantine":
            raise batch.StopRequested(layer)

    try:
        batch.run_daily_batch(spark, b, root, d, fail_on_divergence=False, after_write=stop_after_quarantine)
    except batch.StopRequested:
        pass
    batch.run_daily_batch(spark, b, root, d, fail_on_divergence=False)
    return batch.stored_counts(spark, root)


RERUN_DATE_SQL = f"""
WITH tagged AS ({TAGGED_ORDERS_SQL}), silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL})
SELECT 'raw_pedidos' AS camada, ingest_date AS data, COUNT(*) AS linhas FROM pedidos_raw GROUP BY ALL
UNION ALL SELECT 'quarantine', ingest_date, COUNT(*) FROM tagged
    WHERE motivo_rejeicao IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'silver', data, COUNT(*) FROM silver GROUP BY ALL
UNION ALL SELECT 'gold', data, COUNT(*) FROM gold GROUP BY ALL
"""


def gold_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, run the dates with corrected snapshots again, and list the Gold groups that changed."""
    root = fresh_root(spark, "restated")
    b = _batch_inputs(spark, tables_dir)
    batch.backfill(spark, b, root, fail_on_divergence=False)
    customers = inputs.read_table(spark, tables_dir, "clientes_corrigidos")
    products = inputs.read_table(spark, tables_dir, "produtos_corrigidos")
    return corrections.restate(spark, b, root, customers, products)


# Snapshots with their corrected dates replaced, and those dates.
_CORRECTED_SNAPSHOTS_SQL = """
clientes_novos AS (
    SELECT * FROM clientes_raw WHERE ingest_date NOT IN (SELECT ingest_date FROM clientes_corrigidos)
    UNION ALL BY NAME SELECT * FROM clientes_corrigidos),
produtos_novos AS (
    SELECT * FROM produtos_raw WHERE ingest_date NOT IN (SELECT ingest_date FROM produtos_corrigidos)
    UNION ALL BY NAME SELECT * FROM produtos_corrigidos),
datas AS (SELECT ingest_date FROM clientes_corrigidos UNION SELECT ingest_date FROM produtos_corrigidos)
"""


def _with_corrections(sql: str) -> str:
    return sql.replace("clientes_raw", "clientes_novos").replace("produtos_raw", "produtos_novos")


GOLD_RESTATEMENT_DIFF_SQL = f"""
WITH {_CORRECTED_SNAPSHOTS_SQL},
a AS (SELECT * FROM ({GOLD_SQL}) WHERE data IN (SELECT ingest_date FROM datas)),
d AS (SELECT * FROM ({_with_corrections(GOLD_SQL)}) WHERE data IN (SELECT ingest_date FROM datas))
SELECT data, uf, categoria,
    CASE WHEN a.qtd_pedidos IS NULL THEN 'nova' WHEN d.qtd_pedidos IS NULL THEN 'removida'
         ELSE 'alterada' END AS mudanca,
    a.quantidade_total AS quantidade_total_antes, d.quantidade_total AS quantidade_total_depois,
    a.valor_total_vendas AS valor_total_vendas_antes, d.valor_total_vendas AS valor_total_vendas_depois,
    a.qtd_pedidos AS qtd_pedidos_antes, d.qtd_pedidos AS qtd_pedidos_depois,
    a.ticket_medio AS ticket_medio_antes, d.ticket_medio AS ticket_medio_depois
FROM a FULL JOIN d USING (data, uf, categoria)
WHERE a.quantidade_total IS DISTINCT FROM d.quantidade_total
   OR a.valor_total_vendas IS DISTINCT FROM d.valor_total_vendas
   OR a.qtd_pedidos IS DISTINCT FROM d.qtd_pedidos OR a.ticket_medio IS DISTINCT FROM d.ticket_medio
"""


def quarantine_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then check the quarantined lines of dates with corrected snapshots again."""
    root = fresh_root(spark, "reprocessed")
    batch.backfill(spark, _batch_inputs(spark, tables_dir), root, fail_on_divergence=False)
    customers = inputs.read_table(spark, tables_dir, "clientes_corrigidos")
    products = inputs.read_table(spark, tables_dir, "produtos_corrigidos")
    return corrections.reprocess_quarantine(spark, root, customers, products)


QUARANTINE_REPROCESS_SQL = f"""
WITH {_CORRECTED_SNAPSHOTS_SQL},
antes AS (SELECT * FROM ({TAGGED_ORDERS_SQL})
    WHERE motivo_rejeicao IS NOT NULL AND ingest_date IN (SELECT ingest_date FROM datas)),
depois AS (SELECT DISTINCT ingest_date, cliente_id, product_id, quantidade, motivo_rejeicao
    FROM ({_with_corrections(TAGGED_ORDERS_SQL)}))
SELECT a.ingest_date AS data, a.pedido_id, a.cliente_id, a.product_id, a.quantidade, a.data_pedido,
    a.motivo_rejeicao AS motivo_anterior, d.motivo_rejeicao
FROM antes a JOIN depois d ON a.ingest_date = d.ingest_date AND a.cliente_id IS NOT DISTINCT FROM d.cliente_id
    AND a.product_id IS NOT DISTINCT FROM d.product_id AND a.quantidade IS NOT DISTINCT FROM d.quantidade
"""


ERASED_CUSTOMERS = ("C0000000001", "C0000000002")


def erase_customer_names(
    spark: SparkSession, tables_dir: str, customer_ids: Iterable[str] = ERASED_CUSTOMERS
) -> DataFrame:
    """Backfill, then erase the names of some customers; how many stored rows are theirs."""
    root = fresh_root(spark, "erased")
    batch.backfill(spark, _batch_inputs(spark, tables_dir), root, fail_on_divergence=False)
    return privacy.erase_names(spark, root, customer_ids)


ERASE_CUSTOMER_NAMES_SQL = f"""
SELECT 'raw_clientes' AS camada, ingest_date AS data, COUNT(*) AS linhas FROM clientes_raw
WHERE cliente_id IN {ERASED_CUSTOMERS} AND ingest_date IN (SELECT ingest_date FROM pedidos_raw) GROUP BY ALL
UNION ALL SELECT 'silver', data, COUNT(*) FROM ({SILVER_SQL}) WHERE cliente_id IN {ERASED_CUSTOMERS} GROUP BY ALL
"""


SHOWN_CUSTOMERS = ("C0000000002", "C0000000004")


def customer_order_lookup(spark: SparkSession, tables_dir: str, customer_ids: Iterable[str] = SHOWN_CUSTOMERS) -> DataFrame:
    """Every stored order line of some customers, sold or rejected, found through an index."""
    root, _ = backfilled_lake(spark, tables_dir)
    if root not in _INDEXES:
        _INDEXES[root] = lookup.build_index(spark, root)
    return lookup.find_customer_lines(spark, _INDEXES[root], customer_ids)


CUSTOMER_ORDER_LOOKUP_SQL = f"""
SELECT 'silver' AS camada, data, cliente_id, pedido_id, product_id, CAST(quantidade AS VARCHAR) AS quantidade,
    data_pedido, valor_total, NULL AS motivo_rejeicao FROM ({SILVER_SQL}) WHERE cliente_id IN {SHOWN_CUSTOMERS}
UNION ALL SELECT 'quarantine', data, cliente_id, pedido_id, product_id, quantidade, data_pedido, NULL, motivo_rejeicao
FROM ({BUILD_QUARANTINE_SQL}) WHERE cliente_id IN {SHOWN_CUSTOMERS}
"""


def load_partner_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, load all partner files, and return Gold over both sources."""
    root, b = fresh_root(spark, "partners"), _batch_inputs(spark, tables_dir)
    batch.backfill(spark, b, root, fail_on_divergence=False)
    lines = inputs.read_table(spark, tables_dir, "pedidos_csv_linhas")
    batch.load_partner_orders(spark, b, lines, root, fail_on_divergence=False)
    return read_layer(spark, GOLD, root).select(*sales.GOLD_COLUMNS)


LOAD_PARTNER_ORDERS_SQL = f"""
WITH todos AS (
    SELECT * FROM pedidos_raw UNION ALL BY NAME
    SELECT pedido_id, cliente_id, product_id, quantidade, data_pedido, ingest_date, NULL::TIMESTAMP AS recebido_em
    FROM ({INGEST_PARTNER_CSV_SQL}) WHERE erro IS NULL)
{GOLD_SQL.replace("WITH silver", ", silver", 1).replace("pedidos_raw", "todos")}
"""


# --- catalog -----------------------------------------------------------------------


def register_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the six tables over the backfilled layers (again: a no-op) and list partitions."""
    root, database = backfilled_lake(spark, tables_dir)
    catalog.register_tables(spark, root, database)
    return catalog.partitions(spark, database)


REGISTER_CATALOG_SQL = f"""
WITH tagged AS ({TAGGED_ORDERS_SQL}), d AS (SELECT DISTINCT ingest_date FROM pedidos_raw),
silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL})
SELECT DISTINCT 'clientes_raw' AS tabela, ingest_date AS particao FROM clientes_raw
    WHERE ingest_date IN (SELECT * FROM d)
UNION ALL SELECT DISTINCT 'produtos_raw', ingest_date FROM produtos_raw
    WHERE ingest_date IN (SELECT * FROM d)
UNION ALL SELECT DISTINCT 'pedidos_raw', ingest_date FROM pedidos_raw
UNION ALL SELECT 'pedidos_rejeitados', ingest_date FROM d
UNION ALL SELECT 'fato_vendas', ingest_date FROM d
UNION ALL SELECT 'vendas_uf_categoria', ingest_date FROM d
"""


def catalog_new_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register after all but the latest date, then run it and rediscover partitions.

    Returns, per registered table, the rows of the latest date seen through the catalog.
    """
    root = fresh_root(spark, "catalog")
    database = fresh_database_name("catalog")
    b = _batch_inputs(spark, tables_dir)
    dates = sorted(r[0] for r in b.orders.select("ingest_date").distinct().collect())
    late = dates[-1]
    if len(dates) > 1:
        batch.run_batch(spark, b, root, dates[:-1], fail_on_divergence=False)
    catalog.register_tables(spark, root, database)
    batch.run_daily_batch(spark, b, root, late, fail_on_divergence=False)
    catalog.rediscover_partitions(spark, database)
    frames = [
        catalog.table(spark, database, spec)
        .where(F.col(spec.partition_col) == late)
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.lit(spec.name).alias("tabela"), "linhas")
        for spec in (CUSTOMERS_RAW, PRODUCTS_RAW, ORDERS_RAW, QUARANTINE, SILVER, GOLD)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CATALOG_NEW_PARTITION_SQL = f"""
WITH tagged AS ({TAGGED_ORDERS_SQL}), silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL}),
late AS (SELECT max(ingest_date) AS d FROM pedidos_raw)
SELECT 'clientes_raw' AS tabela, COUNT(*) AS linhas FROM clientes_raw WHERE ingest_date = (SELECT d FROM late)
UNION ALL SELECT 'produtos_raw', COUNT(*) FROM produtos_raw WHERE ingest_date = (SELECT d FROM late)
UNION ALL SELECT 'pedidos_raw', COUNT(*) FROM pedidos_raw WHERE ingest_date = (SELECT d FROM late)
UNION ALL SELECT 'pedidos_rejeitados', COUNT(*) FROM tagged
    WHERE motivo_rejeicao IS NOT NULL AND ingest_date = (SELECT d FROM late)
UNION ALL SELECT 'fato_vendas', COUNT(*) FROM silver WHERE data = (SELECT d FROM late)
UNION ALL SELECT 'vendas_uf_categoria', COUNT(*) FROM gold WHERE data = (SELECT d FROM late)
"""


def quarantine_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored quarantine row read back through the registered JSON table."""
    return catalog.table(spark, _database(spark, tables_dir), QUARANTINE)


QUARANTINE_JSON_ROUNDTRIP_SQL = BUILD_QUARANTINE_SQL


def silver_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored Silver row read back through the registered Parquet table."""
    return catalog.table(spark, _database(spark, tables_dir), SILVER)


SILVER_PARQUET_ROUNDTRIP_SQL = SILVER_SQL


def gold_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored Gold row read back through the registered Parquet table, date first."""
    return catalog.table(spark, _database(spark, tables_dir), GOLD).select(*sales.GOLD_COLUMNS)


GOLD_PARQUET_ROUNDTRIP_SQL = GOLD_SQL


# --- audits of one date -------------------------------------------------------------


def list_raw_orders(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.list_raw_orders(spark, _database(spark, tables_dir), d)


LIST_RAW_ORDERS_SQL = f"""
SELECT pedido_id, cliente_id, product_id, quantidade, data_pedido, recebido_em, ingest_date
FROM pedidos_raw WHERE ingest_date = '{AUDIT_DATE}' ORDER BY pedido_id NULLS LAST
"""


def list_quarantine(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.list_quarantine(spark, _database(spark, tables_dir), d)


LIST_QUARANTINE_SQL = f"""
SELECT * FROM ({BUILD_QUARANTINE_SQL}) WHERE data = '{AUDIT_DATE}' ORDER BY pedido_id NULLS LAST
"""


def list_silver(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.list_silver(spark, _database(spark, tables_dir), d)


LIST_SILVER_SQL = f"""
SELECT * FROM ({SILVER_SQL}) WHERE data = '{AUDIT_DATE}' ORDER BY pedido_id NULLS LAST
"""


def list_gold(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.list_gold(spark, _database(spark, tables_dir), d)


LIST_GOLD_SQL = f"""
SELECT uf, categoria, quantidade_total, valor_total_vendas, qtd_pedidos, ticket_medio, data
FROM ({GOLD_SQL}) WHERE data = '{AUDIT_DATE}' ORDER BY uf, categoria
"""


def file_audit_raw(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.file_audit(spark, _database(spark, tables_dir), ORDERS_RAW, d)


def file_audit_silver(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.file_audit(spark, _database(spark, tables_dir), SILVER, d)


def file_audit_gold(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.file_audit(spark, _database(spark, tables_dir), GOLD, d)


def reconcile_layers(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.reconcile(spark, _database(spark, tables_dir), d)


def reconcile_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reconcile_all(spark, _database(spark, tables_dir))


RECONCILE_ALL_DATES_SQL = f"""
WITH tagged AS ({TAGGED_ORDERS_SQL}), silver AS ({SILVER_SQL}),
r AS (SELECT ingest_date AS data, COUNT(*) AS total_raw,
        COUNT(*) FILTER (WHERE motivo_rejeicao IS NOT NULL) AS total_rejeitados
      FROM tagged GROUP BY ALL),
s AS (SELECT data, COUNT(*) AS total_validos FROM silver GROUP BY ALL)
SELECT r.data, r.total_raw, COALESCE(s.total_validos, 0) AS total_validos, r.total_rejeitados,
    COALESCE(s.total_validos, 0) + r.total_rejeitados AS total_processado,
    CASE WHEN r.total_raw = COALESCE(s.total_validos, 0) + r.total_rejeitados
         THEN 'OK' ELSE 'DIVERGENCIA' END AS conciliacao
FROM r LEFT JOIN s USING (data)
"""

RECONCILE_LAYERS_SQL = f"SELECT * EXCLUDE (data) FROM ({RECONCILE_ALL_DATES_SQL}) WHERE data = '{AUDIT_DATE}'"


def rejection_report(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.rejection_report(spark, _database(spark, tables_dir), d)


REJECTION_REPORT_SQL = f"""
SELECT pedido_id, quantidade, cliente_id, product_id, motivo_rejeicao
FROM ({BUILD_QUARANTINE_SQL}) WHERE data = '{AUDIT_DATE}' ORDER BY pedido_id NULLS LAST
"""


def sales_report(spark: SparkSession, tables_dir: str, d: str = AUDIT_DATE) -> DataFrame:
    return audit.sales_report(spark, _database(spark, tables_dir), d)


SALES_REPORT_SQL = f"""
SELECT uf, categoria, quantidade_total, valor_total_vendas, qtd_pedidos, ticket_medio
FROM ({GOLD_SQL}) WHERE data = '{AUDIT_DATE}'
ORDER BY valor_total_vendas DESC, uf, categoria
"""
