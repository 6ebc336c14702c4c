"""Sales metrics over Silver rows, for any choice of grouping keys.

Units are summed, revenue is the exact cent sum of line totals, orders are
counted exactly and distinctly, and the average order value is revenue over
distinct orders rounded to cents (not the mean of the lines).

Scale notes: sums and counts aggregate partially before the shuffle, so a hot
group costs no more than a cold one. The exact distinct order count is planned
by Spark as a two-level aggregation, first on (keys, order id), which spreads a
hot group over many tasks, then on the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.money import sum_cents, ticket


def sales_metrics(silver: DataFrame, keys: list[str], with_ticket: bool = True) -> DataFrame:
    """One row per non-null combination of ``keys`` with the four Gold measures.

    Rows with a null key are left out; keys compare as exact text.
    """
    if keys:
        silver = silver.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    out = silver.groupBy(*keys).agg(
        F.sum("quantidade").cast("bigint").alias("quantidade_total"),
        sum_cents(F.col("valor_total")).alias("valor_total_vendas"),
        F.count_distinct("pedido_id").alias("qtd_pedidos"),
    )
    if with_ticket:
        out = out.withColumn("ticket_medio", ticket(F.col("valor_total_vendas"), F.col("qtd_pedidos")))
    return out
