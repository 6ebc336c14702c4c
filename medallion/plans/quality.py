"""Validation plans that need only key existence, not the enrichment.

:func:`tag_orders` gives the same result as
:func:`medallion.plans.sales.validate_orders` but joins the order lines to the
sets of distinct snapshot keys instead of to the snapshot rows, so no name or
price travels through the shuffle. Use it when only the reasons are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.operators.fuzzy import nearest_keys
from medallion.operators.rules import Rule, reasons
from medallion.operators.snapshot import dealt_anew
from medallion.plans import sales


def tag_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, keep: list[str] | tuple = ()
) -> DataFrame:
    """One row per order line with ``quantidade_num`` and ``motivo_rejeicao``.

    ``keep`` names further columns of the order lines to carry along.
    """
    lines = sales.with_quantity(orders.select(*sales.ORDER_COLUMNS, *keep))
    for snapshot, key, flag in ((products, "product_id", "_has_product"), (customers, "cliente_id", "_has_customer")):
        keys = snapshot.select("ingest_date", key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        dealt = dealt_anew(["ingest_date", key])
        lines = lines.withColumn("_dealt", dealt).join(keys.withColumn("_dealt", dealt), ["ingest_date", key, "_dealt"], "left")
        lines = lines.drop("_dealt")
    q = F.col("quantidade_num")
    return lines.withColumn(
        "motivo_rejeicao",
        reasons(
            Rule(sales.REASON_INVALID_QUANTITY, q.isNull()),
            Rule(sales.REASON_NONPOSITIVE_QUANTITY, q <= 0),
            Rule(sales.REASON_UNKNOWN_PRODUCT, F.col("_has_product").isNull()),
            Rule(sales.REASON_UNKNOWN_CUSTOMER, F.col("_has_customer").isNull()),
        ),
    ).select(*sales.TAGGED_COLUMNS, *keep)


def orphan_keys(orders: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Per (ingest_date, key): lines whose key is null or absent from that date's snapshot.

    Lines are counted per key first (partial aggregation collapses a hot key to
    one row per task), and only those counts meet the snapshot key set.
    """
    counts = orders.groupBy("ingest_date", key).agg(F.count(F.lit(1)).alias("linhas"))
    known = snapshot.select("ingest_date", key).where(F.col(key).isNotNull()).distinct()
    return counts.join(known, ["ingest_date", key], "left_anti").select("ingest_date", key, "linhas")


def suggest_keys(orders: DataFrame, snapshots: DataFrame, key: str) -> DataFrame:
    """For each id on order lines that no snapshot of any date holds, the registered ids nearest to it.

    (id_desconhecido, id_sugerido, distancia, linhas), with the number of lines that have the unknown id.
    """
    counts = orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("linhas"))
    registered = snapshots.select(key).distinct()
    unknown = counts.join(registered, key, "left_anti")
    found = nearest_keys(unknown.select(key), registered)
    return found.join(unknown.withColumnRenamed(key, "key"), "key").select(
        F.col("key").alias("id_desconhecido"), F.col("suggestion").alias("id_sugerido"), F.col("edits").alias("distancia"), "linhas"
    )
