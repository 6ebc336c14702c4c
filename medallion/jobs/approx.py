"""Estimated counts and quantiles for very large inputs.

Distinct counts use HLL sketches (``hll_sketch_agg``): each task builds a small
sketch per group and only sketches are shuffled and merged, however many rows
or distinct values a group holds. While a group has few distinct values the
sketch keeps them as an exact list, so small counts come out exact; beyond
that the relative standard error is ``1.04 / sqrt(2**lg_k)``. Quantiles use
``percentile_approx``, whose rank error is ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions.money import cents
from medallion.jobs import inputs
from medallion.jobs.reports import stored_silver


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values (HLL sketch, 2**lg_k buckets)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_orders_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold groups with an estimated distinct order count (about 0.8% standard error)."""
    silver = stored_silver(spark, tables_dir)
    return (
        silver.where(F.col("uf").isNotNull() & F.col("categoria").isNotNull())
        .groupBy("data", "uf", "categoria")
        .agg(
            F.sum("quantidade").cast("bigint").alias("quantidade_total"),
            approx_distinct("pedido_id", 14).alias("qtd_pedidos_aprox"),
        )
    )


def approx_distinct_customers_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and estimated distinct customers per ingestion date (about 0.4% standard error)."""
    return (
        inputs.orders(spark, tables_dir)
        .groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("linhas"), approx_distinct("cliente_id", 16).alias("clientes_aprox"))
    )


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per state: exact order count and estimated 50th, 90th and 99th percentile order value.

    Order values are exact cent sums per (state, order), computed first; the
    quantile sketch then aggregates partially per state, so a large state does
    not gather its orders in one task.
    """
    silver = stored_silver(spark, tables_dir)
    orders = (
        silver.where(F.col("uf").isNotNull() & F.col("pedido_id").isNotNull())
        .groupBy("uf", "pedido_id")
        .agg(F.coalesce(F.sum(cents(F.col("valor_total"))), F.lit(0)).cast("double").alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("uf")
        .agg(F.count(F.lit(1)).alias("pedidos"), q.alias("_q"))
        .select(
            "uf",
            "pedidos",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all landed order lines, with their line counts.

    Lines are counted per customer with partial aggregation (a hot customer is
    one partial count per task), and the total is a one-row aggregate joined
    to every candidate. The counts are exact, which is within any error bound.
    """
    orders = inputs.orders(spark, tables_dir).select("cliente_id")
    total = orders.agg(F.count(F.lit(1)).alias("_n"))
    per_customer = (
        orders.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(F.count(F.lit(1)).alias("linhas_aprox"))
    )
    return (
        per_customer.crossJoin(F.broadcast(total))
        .where(F.col("linhas_aprox") >= F.col("_n") * F.lit(share))
        .select("cliente_id", "linhas_aprox")
    )
