"""Erasing customers' names from the stored layers.

Names are stored with the Raw customer snapshots and with the Silver sales. The ids are looked
up in both, reading only the id, the name and the date, and only dates that still hold a name
are written anew. All sales figures, row counts and other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.sources import catalog
from medallion.sources.lake import read_layer
from medallion.sources.replace import finish_replacements, replace_partitions
from medallion.sources.tables import CUSTOMERS_RAW, SILVER

NAMED_LAYERS = (("raw_clientes", CUSTOMERS_RAW), ("silver", SILVER))
REPORT = "camada string, data string, linhas long"


def erase_names(spark: SparkSession, root: str, customer_ids: Iterable[str], database: str | None = None) -> DataFrame:
    """Set the name to null wherever one of the ids is stored; (camada, data, linhas) of their rows.

    Ids compare as exact text. Rows that had no name before count too. Erasing again, or after a
    stop, gives the same result. A later run of a date lands the names that its inputs still hold,
    so they must be erased at the source as well.
    """
    finish_replacements(spark, root)
    listed = F.col("cliente_id").isin(list(customer_ids))
    report, changes = [], []
    for layer, spec in NAMED_LAYERS:
        date = F.col(spec.partition_col)
        found = read_layer(spark, spec, root).where(listed).groupBy(date.alias("data"))
        found = found.agg(F.count(F.lit(1)).alias("rows"), F.count("nome_cliente").alias("named")).collect()
        report += [(layer, r["data"], r["rows"]) for r in found]
        named = sorted(r["data"] for r in found if r["named"])
        changes.append((spec, _without_names(read_layer(spark, spec, root, named), listed), named))
    replace_partitions(spark, root, changes)
    for (_, spec), (_, _, dates) in zip(NAMED_LAYERS, changes):
        if not read_layer(spark, spec, root, dates).where(listed & F.col("nome_cliente").isNotNull()).isEmpty():
            raise RuntimeError(f"{spec.name} still holds names that were to be erased")
    if database:
        catalog.refresh_tables(spark, database, [spec for _, spec in NAMED_LAYERS])
    return spark.createDataFrame(report, REPORT)


def _without_names(rows: DataFrame, listed: Column) -> DataFrame:
    # A null id is in no list, and keeps its name.
    return rows.withColumn("nome_cliente", F.when(~F.coalesce(listed, F.lit(False)), F.col("nome_cliente")))
