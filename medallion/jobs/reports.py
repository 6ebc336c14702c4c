"""Report jobs: sales over the stored Silver table, landing reports over Raw lines.

Sales reports read the Silver layer of the shared backfill of the given tables
(see :func:`medallion.jobs.lake.backfilled_lake`), as an analyst would query the
registered fact table. Landing reports read the landed order lines directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.jobs import inputs
from medallion.jobs.lake import backfilled_lake
from medallion.jobs.oracle_sql import SILVER_SQL, TAGGED_ORDERS_SQL, metrics_sql
from medallion.jobs.quality import valid_orders
from medallion.plans import forecast, periods, reports
from medallion.sources.lake import read_layer
from medallion.sources.tables import SILVER
from medallion.sources.workspace import fresh_root


def stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = backfilled_lake(spark, tables_dir)
    return read_layer(spark, SILVER, root)


def _with_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER_SQL})\n{body}"


def sales_by_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per state over every date, highest revenue first."""
    return reports.sales_by(stored_silver(spark, tables_dir), ["uf"]).orderBy(
        F.desc("valor_total_vendas"), "uf"
    )


SALES_BY_UF_SQL = _with_silver(metrics_sql(["uf"]) + "ORDER BY valor_total_vendas DESC, uf")


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product category over every date."""
    return reports.sales_by(stored_silver(spark, tables_dir), ["categoria"])


SALES_BY_CATEGORY_SQL = _with_silver(metrics_sql(["categoria"]))


def sales_by_uf_category_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold measures per state and category over all dates together."""
    return reports.sales_by(stored_silver(spark, tables_dir), ["uf", "categoria"])


SALES_BY_UF_CATEGORY_ALL_DATES_SQL = _with_silver(metrics_sql(["uf", "categoria"]))


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trend(stored_silver(spark, tables_dir))


DAILY_SALES_TREND_SQL = _with_silver(
    """
SELECT data, COUNT(*) AS linhas, CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
    CAST(SUM(CAST(valor_total AS DECIMAL(18,2))) AS DOUBLE) AS valor_total_vendas,
    COUNT(DISTINCT pedido_id) AS qtd_pedidos, COUNT(DISTINCT cliente_id) AS qtd_clientes
FROM silver GROUP BY data
"""
)


def sales_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.by_order_date(stored_silver(spark, tables_dir))


SALES_BY_ORDER_DATE_SQL = _with_silver(
    """
SELECT CAST(data_pedido AS DATE) AS data_pedido, COUNT(*) AS linhas,
    CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
    CAST(SUM(CAST(valor_total AS DECIMAL(18,2))) AS DOUBLE) AS valor_total_vendas,
    COUNT(DISTINCT pedido_id) AS qtd_pedidos
FROM silver
WHERE regexp_full_match(data_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(data_pedido AS DATE) IS NOT NULL
GROUP BY 1
"""
)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(stored_silver(spark, tables_dir), 10)


TOP_CUSTOMERS_BY_REVENUE_SQL = _with_silver(
    """
SELECT uf, CAST(posicao AS INTEGER) AS posicao, cliente_id, valor_total_vendas, qtd_pedidos FROM (
    SELECT *, row_number() OVER (PARTITION BY uf ORDER BY valor_total_vendas DESC, cliente_id) AS posicao
    FROM (
        SELECT uf, cliente_id,
            CAST(COALESCE(SUM(CAST(valor_total AS DECIMAL(18,2))), 0) AS DOUBLE) AS valor_total_vendas,
            COUNT(DISTINCT pedido_id) AS qtd_pedidos
        FROM silver WHERE uf IS NOT NULL AND cliente_id IS NOT NULL GROUP BY uf, cliente_id
    )
) WHERE posicao <= 10
"""
)


def top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(stored_silver(spark, tables_dir), 20)


TOP_PRODUCTS_BY_UNITS_SQL = _with_silver(
    """
SELECT CAST(row_number() OVER (ORDER BY quantidade_total DESC, product_id) AS INTEGER) AS posicao,
    product_id, quantidade_total, valor_total_vendas, qtd_pedidos
FROM (
    SELECT product_id, CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
        CAST(SUM(CAST(valor_total AS DECIMAL(18,2))) AS DOUBLE) AS valor_total_vendas,
        COUNT(DISTINCT pedido_id) AS qtd_pedidos
    FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
)
ORDER BY quantidade_total DESC, product_id LIMIT 20
"""
)


def category_share_by_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_share(stored_silver(spark, tables_dir))


CATEGORY_SHARE_BY_UF_SQL = _with_silver(
    """
SELECT uf, categoria, CAST(rev AS DOUBLE) AS valor_total_vendas,
    CASE WHEN SUM(rev) OVER (PARTITION BY uf) <> 0
         THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY uf) AS DOUBLE) END AS participacao
FROM (
    SELECT uf, categoria, COALESCE(SUM(CAST(valor_total AS DECIMAL(18,2))), 0) AS rev
    FROM silver WHERE uf IS NOT NULL AND categoria IS NOT NULL GROUP BY uf, categoria
)
"""
)


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_activity(stored_silver(spark, tables_dir))


CUSTOMER_ACTIVITY_SQL = _with_silver(
    """
SELECT cliente_id, COUNT(DISTINCT pedido_id) AS qtd_pedidos, COUNT(DISTINCT data) AS dias_ativos,
    CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
    CAST(SUM(CAST(valor_total AS DECIMAL(18,2))) AS DOUBLE) AS valor_total_vendas,
    MIN(data) AS primeira_data, MAX(data) AS ultima_data
FROM silver WHERE cliente_id IS NOT NULL GROUP BY cliente_id
"""
)


def null_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.null_price_lines(stored_silver(spark, tables_dir))


NULL_PRICE_LINES_SQL = _with_silver(
    """
SELECT data, product_id, COUNT(*) AS linhas, CAST(SUM(quantidade) AS BIGINT) AS quantidade_total
FROM silver WHERE preco IS NULL GROUP BY data, product_id
"""
)


def order_date_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_date_lag(inputs.orders(spark, tables_dir))


ORDER_DATE_LAG_SQL = """
SELECT ingest_date,
    CAST(CASE WHEN regexp_full_match(data_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(ingest_date AS DATE) - TRY_CAST(data_pedido AS DATE) END AS INTEGER) AS atraso_dias,
    COUNT(*) AS linhas
FROM pedidos_raw GROUP BY ALL
"""


def invalid_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invalid_order_dates(inputs.orders(spark, tables_dir))


INVALID_ORDER_DATES_SQL = """
SELECT ingest_date, data_pedido, COUNT(*) AS linhas FROM pedidos_raw
WHERE data_pedido IS NULL OR NOT regexp_full_match(data_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR TRY_CAST(data_pedido AS DATE) IS NULL
GROUP BY ALL
"""


def resent_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resent_lines(inputs.orders(spark, tables_dir))


RESENT_ORDER_LINES_SQL = """
SELECT pedido_id, product_id, MIN(ingest_date) AS primeira_data, MAX(ingest_date) AS ultima_data,
    COUNT(DISTINCT ingest_date) AS datas, COUNT(*) AS linhas
FROM pedidos_raw GROUP BY pedido_id, product_id HAVING COUNT(DISTINCT ingest_date) >= 2
"""


def repeated_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_rows(inputs.orders(spark, tables_dir))


REPEATED_RAW_LINES_SQL = """
SELECT pedido_id, cliente_id, product_id, quantidade, data_pedido, ingest_date, recebido_em,
    COUNT(*) AS copias
FROM pedidos_raw GROUP BY ALL HAVING COUNT(*) >= 2
"""


def order_day_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales charged at another price than the product had when the customer ordered."""
    return reports.order_day_prices(stored_silver(spark, tables_dir), inputs.products(spark, tables_dir))


ORDER_DAY_PRICE_CHECK_SQL = _with_silver("""
, precos AS (
    SELECT product_id, ingest_date, MIN(preco) AS preco_pedido FROM produtos_raw
    WHERE product_id IS NOT NULL GROUP BY ALL
), vendas AS (
    SELECT * FROM silver WHERE preco IS NOT NULL AND regexp_full_match(data_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(data_pedido AS DATE) IS NOT NULL
)
SELECT v.data, v.data_pedido, v.pedido_id, v.cliente_id, v.product_id, v.quantidade, v.preco, p.preco_pedido,
    v.valor_total, round_even(CAST(v.quantidade AS DOUBLE) * p.preco_pedido * 100, 0) / 100 AS valor_pedido
FROM vendas v ASOF JOIN precos p ON v.product_id = p.product_id AND v.data_pedido >= p.ingest_date
WHERE v.preco <> p.preco_pedido
""")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers buy in the same order."""
    return reports.bought_together(stored_silver(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = _with_silver("""
, cestas AS (SELECT DISTINCT pedido_id, product_id FROM silver WHERE pedido_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS pedidos FROM cestas GROUP BY ALL),
juntos AS (
    SELECT a.product_id AS produto_a, b.product_id AS produto_b, COUNT(*) AS pedidos_juntos
    FROM cestas a JOIN cestas b ON a.pedido_id = b.pedido_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT produto_a, produto_b, pedidos_juntos, a.pedidos AS pedidos_a, b.pedidos AS pedidos_b,
    CAST(pedidos_juntos AS DOUBLE) * (SELECT COUNT(DISTINCT pedido_id) FROM cestas) / (CAST(a.pedidos AS DOUBLE) * b.pedidos)
        AS lift
FROM juntos JOIN n a ON a.product_id = produto_a JOIN n b ON b.product_id = produto_b
""")


def distinct_orders_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order value of every period, per state and category."""
    path = periods.store_period_figures(stored_silver(spark, tables_dir), fresh_root(spark, "periods"))
    return periods.sales_by_period(spark, path)


DISTINCT_ORDERS_ANY_RANGE_SQL = _with_silver(f"""
, datas AS (SELECT DISTINCT data FROM silver),
p AS (
    SELECT a.data AS inicio, b.data AS fim, s.*
    FROM datas a JOIN datas b ON a.data <= b.data JOIN silver s ON s.data BETWEEN a.data AND b.data
)
SELECT * EXCLUDE (quantidade_total) FROM ({metrics_sql(["inicio", "fim", "uf", "categoria"], "p")})
""")


def double_counted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far repeated lines, lines sent again and repeated snapshot keys inflate each date's sales."""
    return reports.sales_counted_once(
        stored_silver(spark, tables_dir), valid_orders(spark, tables_dir), inputs.products(spark, tables_dir)
    )


DOUBLE_COUNTED_SALES_SQL = _with_silver(f"""
, linhas AS (
    SELECT DISTINCT * EXCLUDE (motivo_rejeicao) FROM ({TAGGED_ORDERS_SQL}) WHERE motivo_rejeicao IS NULL
), unicas AS (
    SELECT * FROM linhas QUALIFY pedido_id IS NULL OR ingest_date = MIN(ingest_date) OVER (
        PARTITION BY pedido_id, cliente_id, product_id, quantidade, data_pedido)
), valores AS (
    SELECT ingest_date AS data, COUNT(*) AS linhas_unicas, SUM(CAST(round_even(CAST(quantidade_num AS DOUBLE)
        * (SELECT MIN(preco) FROM produtos_raw p WHERE p.ingest_date = u.ingest_date AND p.product_id = u.product_id)
        * 100, 0) / 100 AS DECIMAL(18,2))) AS valor_unico
    FROM unicas u GROUP BY ALL
)
SELECT data, linhas_silver, valor_silver, COALESCE(linhas_unicas, 0) AS linhas_unicas,
    CAST(COALESCE(valor_unico, 0) AS DOUBLE) AS valor_unico
FROM (SELECT data, COUNT(*) AS linhas_silver, CAST(COALESCE(SUM(CAST(valor_total AS DECIMAL(18,2))), 0) AS DOUBLE) AS valor_silver
    FROM silver GROUP BY ALL) LEFT JOIN valores USING (data)
""")


def demand_forecast(spark: SparkSession, tables_dir: str, until: str = "2026-03-08") -> DataFrame:
    """The units of each product expected on each of the seven days after ``until``."""
    return forecast.forecast_units(stored_silver(spark, tables_dir), until)
