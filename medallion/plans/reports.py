"""Sales and landing reports over Silver rows and landed order lines.

Every report is a grouped aggregation that Spark computes partially before the
shuffle, so hot keys (one customer, one product, one state) never gather their
rows in one task. Revenue is always the exact cent sum of line totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.dates import is_iso_date, iso_date, max_iso_date, min_iso_date
from medallion.functions.money import CENT_TYPE, cents, round2, sum_cents
from medallion.operators.asof import join_as_of
from medallion.operators.metrics import sales_metrics
from medallion.operators.pairs import count_pairs
from medallion.operators.topk import top_k, top_k_per_group


def sales_by(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Units, revenue, distinct orders and average order value per ``keys``."""
    return sales_metrics(silver, keys)


def daily_trend(silver: DataFrame) -> DataFrame:
    """Per ingestion date: lines, units, revenue, distinct orders and customers."""
    return silver.groupBy("data").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("quantidade").cast("bigint").alias("quantidade_total"),
        sum_cents(F.col("valor_total"), zero_when_empty=False).alias("valor_total_vendas"),
        F.count_distinct("pedido_id").alias("qtd_pedidos"),
        F.count_distinct("cliente_id").alias("qtd_clientes"),
    )


def by_order_date(silver: DataFrame) -> DataFrame:
    """Per order date (valid ISO dates only): lines, units, revenue, distinct orders."""
    return (
        silver.withColumn("data_pedido", iso_date(F.col("data_pedido")))
        .where(F.col("data_pedido").isNotNull())
        .groupBy("data_pedido")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.sum("quantidade").cast("bigint").alias("quantidade_total"),
            sum_cents(F.col("valor_total"), zero_when_empty=False).alias("valor_total_vendas"),
            F.count_distinct("pedido_id").alias("qtd_pedidos"),
        )
    )


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue in each state."""
    per_customer = (
        silver.where(F.col("uf").isNotNull() & F.col("cliente_id").isNotNull())
        .groupBy("uf", "cliente_id")
        .agg(
            sum_cents(F.col("valor_total")).alias("valor_total_vendas"),
            F.count_distinct("pedido_id").alias("qtd_pedidos"),
        )
    )
    ranked = top_k_per_group(
        per_customer,
        ["uf"],
        [F.desc("valor_total_vendas"), F.asc("cliente_id")],
        k,
        "posicao",
        spread_cols=["cliente_id"],
    )
    return ranked.select("uf", F.col("posicao").cast("int"), "cliente_id", "valor_total_vendas", "qtd_pedidos")


def top_products(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by units."""
    per_product = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantidade").cast("bigint").alias("quantidade_total"),
            sum_cents(F.col("valor_total"), zero_when_empty=False).alias("valor_total_vendas"),
            F.count_distinct("pedido_id").alias("qtd_pedidos"),
        )
    )
    ranked = top_k(per_product, [F.desc("quantidade_total"), F.asc("product_id")], k, "posicao")
    return ranked.select(
        F.col("posicao").cast("int"), "product_id", "quantidade_total", "valor_total_vendas", "qtd_pedidos"
    )


def category_share(silver: DataFrame) -> DataFrame:
    """Each category's share of its state's revenue.

    State totals come from a second, tiny aggregation of the per-category rows
    (at most one row per state and category), joined back on the state.
    """
    per_cat = (
        silver.where(F.col("uf").isNotNull() & F.col("categoria").isNotNull())
        .groupBy("uf", "categoria")
        .agg(F.sum(cents(F.col("valor_total"))).alias("_rev"))
    )
    per_uf = per_cat.groupBy("uf").agg(F.sum("_rev").alias("_uf_rev"))
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast(CENT_TYPE)).cast("double")
    uf_rev = F.coalesce(F.col("_uf_rev"), F.lit(0).cast(CENT_TYPE)).cast("double")
    return per_cat.join(per_uf, "uf").select(
        "uf",
        "categoria",
        rev.alias("valor_total_vendas"),
        F.when(uf_rev != 0, rev / uf_rev).alias("participacao"),
    )


def customer_activity(silver: DataFrame) -> DataFrame:
    """Per customer: distinct orders, active days, units, revenue, first and last date."""
    return (
        silver.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(
            F.count_distinct("pedido_id").alias("qtd_pedidos"),
            F.count_distinct("data").alias("dias_ativos"),
            F.sum("quantidade").cast("bigint").alias("quantidade_total"),
            sum_cents(F.col("valor_total"), zero_when_empty=False).alias("valor_total_vendas"),
            min_iso_date(F.col("data")).alias("primeira_data"),
            max_iso_date(F.col("data")).alias("ultima_data"),
        )
    )


def null_price_lines(silver: DataFrame) -> DataFrame:
    """Silver lines with no price, per date and product."""
    return (
        silver.where(F.col("preco").isNull())
        .groupBy("data", "product_id")
        .agg(F.count(F.lit(1)).alias("linhas"), F.sum("quantidade").cast("bigint").alias("quantidade_total"))
    )


def order_date_lag(orders: DataFrame) -> DataFrame:
    """Lines per ingestion date and whole days between order date and ingestion."""
    lag = F.date_diff(F.to_date("ingest_date"), iso_date(F.col("data_pedido"))).cast("int")
    return (
        orders.withColumn("atraso_dias", lag)
        .groupBy("ingest_date", "atraso_dias")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def invalid_order_dates(orders: DataFrame) -> DataFrame:
    """Order-date texts that are not real ISO dates, per ingestion date."""
    return (
        orders.where(iso_date(F.col("data_pedido")).isNull())
        .groupBy("ingest_date", "data_pedido")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def resent_lines(orders: DataFrame) -> DataFrame:
    """Line keys (order, product; null equal to null) landed on two or more dates."""
    return (
        orders.groupBy("pedido_id", "product_id")
        .agg(
            min_iso_date(F.col("ingest_date")).alias("primeira_data"),
            max_iso_date(F.col("ingest_date")).alias("ultima_data"),
            F.count_distinct("ingest_date").alias("datas"),
            F.count(F.lit(1)).alias("linhas"),
        )
        .where(F.col("datas") >= 2)
    )


def repeated_rows(orders: DataFrame) -> DataFrame:
    """Rows identical in every column (null equal to null) that occur twice or more."""
    return orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") >= 2)


def order_day_prices(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Silver rows charged at another price than the product had on the day the customer ordered.

    A line that lands late meets the snapshot of its landing day. The price of the order day is
    that of the latest snapshot up to then which holds the product, the lowest one if it holds
    several. Rows without a price on either side, or without a real order date, are left out.
    """
    prices = products.groupBy("product_id", "ingest_date").agg(F.min("preco").alias("preco_pedido"))
    sold = silver.where(F.col("preco").isNotNull() & is_iso_date(F.col("data_pedido")))
    priced = join_as_of(sold, prices, ["product_id"], "data_pedido", "ingest_date", ["preco_pedido"])
    return priced.where(F.col("preco") != F.col("preco_pedido")).select(
        "data",
        "data_pedido",
        "pedido_id",
        "cliente_id",
        "product_id",
        "quantidade",
        "preco",
        "preco_pedido",
        "valor_total",
        round2(F.col("quantidade").cast("double") * F.col("preco_pedido")).alias("valor_pedido"),
    )


def bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products found in the same orders, and how much more often than by chance (``lift``).

    An order holds each of its products once, also when its lines landed on several dates.
    """
    baskets = silver.where(F.col("pedido_id").isNotNull()).select("pedido_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("pedido_id").cast("double").alias("pedidos"))
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = count_pairs(baskets, "pedido_id", "product_id").select(
        F.col("item_a").alias("produto_a"), F.col("item_b").alias("produto_b"), F.col("together").alias("pedidos_juntos")
    )
    for side in ("a", "b"):
        counts = single.select(F.col("product_id").alias(f"produto_{side}"), F.col("n").alias(f"pedidos_{side}"))
        pairs = pairs.join(counts, f"produto_{side}")
    lift = F.col("pedidos_juntos") * F.col("pedidos") / (F.col("pedidos_a").cast("double") * F.col("pedidos_b"))
    # One row on the right.
    return pairs.crossJoin(orders).select(
        "produto_a", "produto_b", "pedidos_juntos", "pedidos_a", "pedidos_b", lift.alias("lift")
    )


def sales_counted_once(silver: DataFrame, valid: DataFrame, products: DataFrame) -> DataFrame:
    """Per ingestion date of Silver: its lines and revenue as stored, and with every sale counted once.

    Of equal order lines one counts, and of lines that were sent again on later dates only those of
    the earliest date. Lines without an order id can't be told to be sent again. A product that the
    date's snapshot holds several times has its lowest price. ``valid`` are the valid order lines.
    """
    line = ["pedido_id", "cliente_id", "product_id", "quantidade", "data_pedido"]
    different = valid.select(*line, "quantidade_num", "ingest_date", "recebido_em").distinct()
    landed = different.groupBy(*line, "quantidade_num", "ingest_date").agg(F.count(F.lit(1)).alias("n"))
    alone = F.when(F.col("pedido_id").isNull(), F.col("ingest_date")).alias("alone")
    first = landed.groupBy(*line, "quantidade_num", alone).agg(F.min(F.struct("ingest_date", "n")).alias("first"))
    # Few rows are left of a hot product before it meets its price.
    sold = first.groupBy("first.ingest_date", "product_id", "quantidade_num").agg(F.sum("first.n").alias("n"))
    prices = products.groupBy("ingest_date", "product_id").agg(F.min("preco").alias("preco"))
    value = cents(round2(F.col("quantidade_num").cast("double") * F.col("preco")))
    once = sold.join(prices, ["ingest_date", "product_id"], "left").groupBy(F.col("ingest_date").alias("data")).agg(
        F.sum("n").alias("linhas_unicas"), F.sum((value * F.col("n")).cast(CENT_TYPE)).cast("double").alias("valor_unico")
    )
    stored = silver.groupBy("data").agg(
        F.count(F.lit(1)).alias("linhas_silver"), sum_cents(F.col("valor_total")).alias("valor_silver")
    )
    return stored.join(once, "data", "left").fillna(0, ["linhas_unicas", "valor_unico"])
