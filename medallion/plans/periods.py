"""Order counts and average order values for any period, from small stored figures.

Distinct counts of single dates can't be added up, since an order may land on several dates. But
an order counts in a period exactly once: on its first date there, the one whose previous date
lies before the period. So it is enough to store how many orders of a group have each pair of
date and previous date. The number of these rows depends on the calendar, not on the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.functions.money import CENT_TYPE, cents, ticket

GROUP = ["uf", "categoria"]
NEVER = ""
FIGURES_SCHEMA = f"uf string, categoria string, data string, anterior string, pedidos long, valor {CENT_TYPE}"


def period_figures(silver: DataFrame) -> DataFrame:
    """Per group and date: new orders by their previous date (empty if none), and the revenue of the date.

    The revenue stands in the row without a previous date. Rows without a group only show that
    there were sales on a date.
    """
    seen = silver.select(*GROUP, "pedido_id", "data").dropna().select(*GROUP, "pedido_id", "data").distinct()
    # An order has at most one row per date in a group.
    before = F.lag("data", 1, NEVER).over(Window.partitionBy(*GROUP, "pedido_id").orderBy("data"))
    orders = seen.select(*GROUP, "data", before.alias("anterior")).groupBy(*GROUP, "data", "anterior").agg(F.count("*").alias("pedidos"))
    revenue = silver.groupBy(*GROUP, "data").agg(F.sum(cents(F.col("valor_total"))).alias("valor"))
    orders = orders.select("*", F.lit(None).cast(CENT_TYPE).alias("valor"))
    revenue = revenue.select(*GROUP, "data", F.lit(NEVER).alias("anterior"), F.lit(0).alias("pedidos"), "valor")
    both = orders.unionByName(revenue).groupBy(*GROUP, "data", "anterior")
    return both.agg(F.sum("pedidos").alias("pedidos"), F.sum("valor").cast(CENT_TYPE).alias("valor"))


def store_period_figures(silver: DataFrame, root: str) -> str:
    """Write the figures of all dates; returns where."""
    path = f"{root.rstrip('/')}/gold/pedidos_por_data"
    period_figures(silver).write.mode("overwrite").parquet(path)
    return path


def sales_by_period(spark: SparkSession, path: str, periods: DataFrame | None = None) -> DataFrame:
    """Revenue, distinct orders and average order value per group for ``periods`` (inicio, fim).

    Without ``periods``, for every pair of stored dates. Only the stored figures are read.
    """
    figures = spark.read.schema(FIGURES_SCHEMA).parquet(path)
    if periods is None:
        dates = figures.select("data").distinct()
        first, last = dates.select(F.col("data").alias("inicio")), dates.select(F.col("data").alias("fim"))
        periods = first.join(last, F.col("inicio") <= F.col("fim"))
    inside = figures.dropna(subset=GROUP).join(periods, F.col("data").between(F.col("inicio"), F.col("fim")))
    found = inside.groupBy("inicio", "fim", *GROUP).agg(
        F.coalesce(F.sum("valor"), F.lit(0).cast(CENT_TYPE)).cast("double").alias("valor_total_vendas"),
        F.coalesce(F.sum(F.when(F.col("anterior") < F.col("inicio"), F.col("pedidos"))), F.lit(0)).alias("qtd_pedidos"),
    )
    return found.withColumn("ticket_medio", ticket(F.col("valor_total_vendas"), F.col("qtd_pedidos")))
