"""In-memory summaries of a batch, for inputs that need not be landed first.

These run validation, Silver and Gold exactly as the batch does, but return
counts and metrics instead of writing layers, so a candidate input (a new
source, a replay, a test extract) can be checked before it is landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.operators.snapshot import first_copy
from medallion.plans import sales
from medallion.plans.quality import tag_orders


def reason_counts(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per ingestion date and exact combination of reasons (null = valid)."""
    return (
        tag_orders(orders, customers, products)
        .groupBy("ingest_date", "motivo_rejeicao")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def gold_by_date(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Gold per ingestion date, state and category, highest revenue first."""
    gold = sales.build_gold(sales.build_silver(orders, customers, products))
    return gold.select(
        F.col("data").alias("ingest_date"),
        "uf",
        "categoria",
        "quantidade_total",
        "valor_total_vendas",
        "qtd_pedidos",
        "ticket_medio",
    ).orderBy(F.desc("valor_total_vendas"), "ingest_date", "uf", "categoria")


def reconcile_batch(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per ingestion date: lines against Silver rows plus rejected lines.

    One join pass serves all three counts: copy 1 of each line counts it once,
    every valid copy is a Silver row.
    """
    matched = sales.match_snapshots(orders, customers, products)
    one = first_copy(["_customer_copy", "_product_copy"])
    valid = F.col("motivo_rejeicao").isNull()
    return (
        matched.groupBy("ingest_date")
        .agg(
            F.count_if(one).alias("total_raw"),
            F.count_if(valid).alias("total_validos"),
            F.count_if(one & ~valid).alias("total_rejeitados"),
        )
        .withColumn(
            "conciliacao",
            F.when(F.col("total_raw") == F.col("total_validos") + F.col("total_rejeitados"), "OK").otherwise(
                "DIVERGENCIA"
            ),
        )
    )
