"""Keeping Gold current as ingestion dates arrive one at a time, in any order.

An order line that is sent again replaces its earlier landings, also those of other dates. What
each landing adds to or withdraws from a group is stored per order line, as rows that only ever
get added: a withdrawal is a row with negative figures. Only the stored lines of orders that
landed take part in a merge. They also tell which orders enter or leave a group, so what the
merge changes in each group is known and stored too, and Gold is the sum of these few rows.
Groups without added or withdrawn lines are left as they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.functions.dates import require_iso_date
from medallion.functions.money import CENT_TYPE, cents, ticket
from medallion.plans import sales
from medallion.plans.batch import Inputs
from medallion.sources.lake import read_layer
from medallion.sources.replace import append_log, finish_replacements, read_log, replace_partitions
from medallion.sources.tables import GOLD

LINE = ["pedido_id", "product_id"]
GROUP = ["data", "uf", "categoria"]
FIGURES = ["linhas", "quantidade", "valor"]
STATE_FOLDER = "_state/gold_lines"
STATE_SCHEMA = (
    "pedido_id string, product_id string, data string, uf string, categoria string, "
    f"linhas long, quantidade long, valor {CENT_TYPE}, merged string"
)
GROUPS_FOLDER = "_state/gold_groups"
GROUPS_SCHEMA = (
    f"data string, uf string, categoria string, linhas long, quantidade long, valor {CENT_TYPE}, pedidos long, merged string"
)
LOG_FOLDER = "_control/gold_merges"
LOG_SCHEMA = "merged string, step string"


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(f).alias(f) for f in FIGURES))


def _stored(spark: SparkSession, root: str, folder: str, schema: str, merged: list[str]) -> DataFrame:
    """Stored changes of the dates in ``merged``; those of a merge that was stopped are ignored."""
    if not merged:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{folder}").where(F.col("merged").isin(merged))


def _lines_of_orders(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose order is in ``landed``; without an order id, those of the same product."""
    alone = F.when(F.col("pedido_id").isNull(), F.col("product_id"))
    orders = landed.select("pedido_id", alone.alias("alone")).distinct().alias("o")
    same = F.col("s.pedido_id").eqNullSafe(F.col("o.pedido_id")) & F.col("s.alone").eqNullSafe(F.col("o.alone"))
    return lines.withColumn("alone", alone).alias("s").join(orders, same, "left_semi").drop("alone")


def line_changes(orders: DataFrame, customers: DataFrame, products: DataFrame, state: DataFrame, d: str) -> DataFrame:
    """The lines of all orders that landed on date ``d``, with what the landing changes.

    ``antes`` is the number of lines that were stored before; the figures are what is added, or
    withdrawn where they are negative. ``guardar`` marks the rows to store. A line that landed but
    was rejected leaves a row without figures, so that this landing is known to be the latest.
    """
    # Lines without a product are always rejected.
    orders = orders.where(F.col("product_id").isNotNull())
    landed = orders.select(*LINE).distinct()
    sold = sales.build_silver(orders, customers, products).withColumn("valor", cents(F.col("valor_total")))
    new = _summed(sold.withColumn("linhas", F.lit(1)), [*LINE, *GROUP])
    nothing = [F.lit(d).alias("data"), *(F.lit(None).cast("string").alias(c) for c in GROUP[1:]), *(F.lit(0).alias(f) for f in FIGURES)]
    new = new.unionByName(landed.select(*LINE, *nothing)).withColumn("nova", F.lit(True))
    stored = _summed(_lines_of_orders(state, landed), [*LINE, *GROUP]).withColumn("nova", F.lit(False))

    # A line has few rows: one for each group of each date on which it landed.
    line = Window.partitionBy(*LINE)
    is_new = F.col("nova")
    rows = stored.unionByName(new).select(
        "*",
        F.max(is_new).over(line).alias("chegou"),
        F.max(F.when(~is_new, F.col("data"))).over(line).alias("anterior"),
        F.max(F.when(is_new, F.col("linhas"))).over(line).alias("vendidas"),
    )
    latest = F.col("chegou") & (F.col("anterior").isNull() | (F.col("anterior") < d))
    sign = F.when(~latest, 0).when(is_new, 1).otherwise(-1)
    known = (F.col("linhas") != 0) | (is_new & (F.col("vendidas") == 0))
    return rows.select(
        *LINE,
        *GROUP,
        F.when(is_new, 0).otherwise(F.col("linhas")).alias("antes"),
        (latest & known).alias("guardar"),
        *((F.col(f) * sign).alias(f) for f in FIGURES),
    )


def group_changes(lines: DataFrame) -> DataFrame:
    """What :func:`line_changes` change in each group; an order counts in it as long as it has a line there."""
    orders = lines.dropna(subset=GROUP).groupBy(*GROUP, "pedido_id").agg(F.sum("antes").alias("antes"), *(F.sum(f).alias(f) for f in FIGURES))
    has_lines = lambda n: (n > 0).cast("long")
    entered = has_lines(F.col("antes") + F.col("linhas")) - has_lines(F.col("antes"))
    orders = orders.where("linhas != 0").withColumn("pedidos", F.when(F.col("pedido_id").isNull(), 0).otherwise(entered))
    return orders.groupBy(*GROUP).agg(*(F.sum(f).alias(f) for f in [*FIGURES, "pedidos"]))


def _renew_gold(spark: SparkSession, root: str, merged: list[str], d: str) -> None:
    """Compute the Gold groups anew that the merge of date ``d`` touched."""
    touched = _stored(spark, root, GROUPS_FOLDER, GROUPS_SCHEMA, [d]).select(*GROUP)
    # Bounded by the calendar.
    dates = sorted(r[0] for r in touched.select("data").distinct().collect())
    changes = _stored(spark, root, GROUPS_FOLDER, GROUPS_SCHEMA, merged).where(F.col("data").isin(dates))
    groups = changes.join(touched, GROUP, "left_semi").groupBy(*GROUP).agg(*(F.sum(f).alias(f) for f in [*FIGURES, "pedidos"]))
    renewed = groups.where("linhas > 0").select(
        *GROUP,
        F.col("quantidade").alias("quantidade_total"),
        F.coalesce("valor", F.lit(0).cast(CENT_TYPE)).cast("double").alias("valor_total_vendas"),
        F.col("pedidos").alias("qtd_pedidos"),
    )
    renewed = renewed.withColumn("ticket_medio", ticket(F.col("valor_total_vendas"), F.col("qtd_pedidos")))
    kept = read_layer(spark, GOLD, root, dates).join(touched, GROUP, "left_anti")
    replace_partitions(spark, root, [(GOLD, kept.select(*sales.GOLD_COLUMNS).unionByName(renewed), dates)])


def merge_date(spark: SparkSession, inputs: Inputs, root: str, d: str) -> None:
    """Merge the order lines that landed on date ``d`` into the Gold stored under ``root``.

    Afterwards Gold is that of the latest landing of each order line among all merged dates. A date
    that was merged before changes nothing. After a stop, the next call first finishes the Gold
    of a merge whose lines were stored.
    """
    require_iso_date(d)
    finish_replacements(spark, root)
    log_path = f"{root.rstrip('/')}/{LOG_FOLDER}"
    log = {tuple(r) for r in read_log(spark, log_path, LOG_SCHEMA).distinct().collect()}
    merged = sorted({date for date, _ in log})
    for date in (x for x in merged if (x, "gold") not in log):
        _renew_gold(spark, root, merged, date)
        append_log(spark, log_path, LOG_SCHEMA, [(date, "gold")])
    if d in merged:
        return
    day = [df.where(F.col("ingest_date") == d) for df in (inputs.orders, inputs.customers, inputs.products)]
    state = _stored(spark, root, STATE_FOLDER, STATE_SCHEMA, merged)
    lines = line_changes(*day, state, d).withColumn("valor", F.col("valor").cast(CENT_TYPE)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = lines.where("guardar").select(*LINE, *GROUP, *FIGURES)
        changes.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{STATE_FOLDER}/merged={d}")
        groups = group_changes(lines).withColumn("valor", F.col("valor").cast(CENT_TYPE))
        groups.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{GROUPS_FOLDER}/merged={d}")
    finally:
        lines.unpersist()
    append_log(spark, log_path, LOG_SCHEMA, [(d, "lines")])
    _renew_gold(spark, root, [*merged, d], d)
    append_log(spark, log_path, LOG_SCHEMA, [(d, "gold")])
