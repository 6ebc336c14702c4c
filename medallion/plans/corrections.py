"""What to do when the source sends snapshots of earlier dates anew.

A corrected snapshot replaces the whole snapshot of its date. Either the dates concerned
are run again in every layer and their Gold is compared with what it was before, or only
their quarantined lines are checked again and moved into Silver where they now pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.operators.snapshot import first_copy
from medallion.plans import batch, sales
from medallion.sources.lake import read_layer
from medallion.sources.replace import finish_replacements, replace_partitions
from medallion.sources.tables import GOLD, QUARANTINE, SILVER, TableSpec
from medallion.sources.workspace import fresh_root

GOLD_KEYS = ["data", "uf", "categoria"]
METRICS = [c for c in sales.GOLD_COLUMNS if c not in GOLD_KEYS]


def corrected(snapshot: DataFrame, corrections: DataFrame) -> DataFrame:
    """``snapshot`` with every date that ``corrections`` holds replaced as a whole."""
    # One row per corrected date, so the broadcast is bounded by the calendar.
    dates = F.broadcast(corrections.select("ingest_date").distinct())
    kept = snapshot.join(dates, "ingest_date", "left_anti")
    return kept.select(*snapshot.columns).unionByName(corrections.select(*snapshot.columns))


def corrected_dates(customers: DataFrame, products: DataFrame) -> list[str]:
    both = customers.select("ingest_date").union(products.select("ingest_date"))
    return sorted(r[0] for r in both.distinct().collect())


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups that only one version of Gold has, or whose metrics differ between the two."""
    old = before.select(*GOLD_KEYS, *[F.col(m).alias(f"{m}_antes") for m in METRICS])
    new = after.select(*GOLD_KEYS, *[F.col(m).alias(f"{m}_depois") for m in METRICS])
    same = reduce(lambda a, b: a & b, [F.col(f"{m}_antes").eqNullSafe(F.col(f"{m}_depois")) for m in METRICS])
    # The order count is never null in a stored group.
    change = (
        F.when(F.col("qtd_pedidos_antes").isNull(), "nova")
        .when(F.col("qtd_pedidos_depois").isNull(), "removida")
        .otherwise("alterada")
    )
    sides = [f"{m}_{side}" for m in METRICS for side in ("antes", "depois")]
    return old.join(new, GOLD_KEYS, "full").where(~same).select(*GOLD_KEYS, change.alias("mudanca"), *sides)


def restate(
    spark: SparkSession,
    inputs: batch.Inputs,
    root: str,
    customers: DataFrame,
    products: DataFrame,
    database: str | None = None,
) -> DataFrame:
    """Run the dates of the corrected snapshots again and return what changed in their Gold.

    The earlier Gold of these dates is first copied to a folder of its own, since the
    rerun replaces it. Other dates aren't touched.
    """
    dates = corrected_dates(customers, products)
    earlier = f"{fresh_root(spark, 'gold_before')}/gold"
    read_layer(spark, GOLD, root, dates).write.parquet(earlier)
    renewed = batch.Inputs(inputs.orders, corrected(inputs.customers, customers), corrected(inputs.products, products))
    batch.run_batch(spark, renewed, root, dates, database, fail_on_divergence=False)
    return gold_changes(spark.read.parquet(earlier), read_layer(spark, GOLD, root, dates))


def _stored_rows(spark: SparkSession, spec: TableSpec, root: str, dates: list[str]) -> dict[str, int]:
    return {r[0]: r[1] for r in read_layer(spark, spec, root, dates).groupBy(spec.partition_col).count().collect()}


def reprocess_quarantine(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Check the quarantined lines of corrected dates again; those that now pass enter Silver.

    Returns every such line with its earlier reasons and its new ones, null where it passed.
    Lines that still fail stay in quarantine with their new reasons, lines already in Silver
    stay as they are, and Gold of these dates is built anew. The three layers change in one step,
    which is finished by the next job if this one stops. Running it again moves nothing.
    Each date is reconciled before and after.
    """
    finish_replacements(spark, root)
    dates = corrected_dates(customers, products)
    quarantined, in_silver = (_stored_rows(spark, spec, root, dates) for spec in (QUARANTINE, SILVER))
    lines = read_layer(spark, QUARANTINE, root, dates).select(
        *[c for c in sales.QUARANTINE_COLUMNS if c in sales.ORDER_COLUMNS],
        F.col("data").alias("ingest_date"),
        F.lit(None).cast("timestamp_ntz").alias("recebido_em"),
        F.col("motivo_rejeicao").alias("motivo_anterior"),
    )
    raw = batch.read_raw(spark, root, dates)
    matched = sales.match_snapshots(
        lines, corrected(raw.customers, customers), corrected(raw.products, products), keep=["motivo_anterior"]
    )
    # Stored first, since the quarantine it is read from is replaced below.
    checked = f"{fresh_root(spark, 'rechecked')}/lines"
    matched.write.parquet(checked)
    matched = spark.read.parquet(checked)
    line, passed = first_copy(["_customer_copy", "_product_copy"]), F.col("motivo_rejeicao").isNull()
    totals = matched.groupBy("ingest_date").agg(
        F.count_if(line).alias("lines"), F.count_if(line & ~passed).alias("left"), F.count_if(passed).alias("added")
    )
    totals = {r["ingest_date"]: r for r in totals.collect()}
    if {d: r["lines"] for d, r in totals.items()} != quarantined:
        raise RuntimeError("the lines checked again are not those in quarantine; nothing was changed")

    silver = read_layer(spark, SILVER, root, dates).unionByName(sales.silver_rows(matched))
    gold = sales.build_gold(silver)
    changes = [(SILVER, silver, dates), (QUARANTINE, sales.quarantine_rows(matched), dates), (GOLD, gold, dates)]
    replace_partitions(spark, root, changes)

    left, now_in_silver = (_stored_rows(spark, spec, root, dates) for spec in (QUARANTINE, SILVER))
    wrong = [
        d
        for d, r in totals.items()
        if left.get(d, 0) != r["left"] or now_in_silver.get(d, 0) != in_silver.get(d, 0) + r["added"]
    ]
    if wrong:
        raise RuntimeError(f"Silver and quarantine don't hold the lines that were moved for {wrong}")
    return matched.where(line).select(
        F.col("ingest_date").alias("data"),
        *[c for c in sales.QUARANTINE_COLUMNS if c in sales.ORDER_COLUMNS],
        "motivo_anterior",
        "motivo_rejeicao",
    )
