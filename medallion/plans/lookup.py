"""Finding every stored order line of a customer without searching all stored files.

The layers are stored by ingestion date, so a customer's lines are spread over all of them. The
index holds the lines of Silver and the quarantine once more, with the few columns a customer is
shown, dealt into folders by a hash of the customer id and sorted by it. A search reads the
folders of its customers only, and in them only the row groups whose range or Bloom filter may
hold the id. The lines of a very large customer are spread over several files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.sources.lake import read_layer
from medallion.sources.tables import QUARANTINE, SILVER

FOLDERS = 256
COLUMNS = [
    "camada",
    "data",
    "cliente_id",
    "pedido_id",
    "product_id",
    "quantidade",
    "data_pedido",
    "valor_total",
    "motivo_rejeicao",
]
INDEX_SCHEMA = ", ".join(f"{c} {'double' if c == 'valor_total' else 'string'}" for c in COLUMNS) + ", pasta int"


def _folder(customer_id: Column) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(FOLDERS)).cast("int")


def customer_lines(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Sold and rejected lines with a customer id, in one form; the quantity is text."""
    sold = silver.select("*", F.lit("silver").alias("camada"), F.lit(None).cast("string").alias("motivo_rejeicao"))
    rejected = quarantine.select("*", F.lit("quarantine").alias("camada"), F.lit(None).cast("double").alias("valor_total"))
    sold = sold.withColumn("quantidade", F.col("quantidade").cast("string"))
    return sold.select(*COLUMNS).unionByName(rejected.select(*COLUMNS)).where(F.col("cliente_id").isNotNull())


def build_index(spark: SparkSession, root: str, row_group_bytes: int = 16 << 20) -> str:
    """Write the index of the layers under ``root``, replacing an earlier one; returns where."""
    path = f"{root.rstrip('/')}/indice/clientes"
    lines = customer_lines(read_layer(spark, SILVER, root), read_layer(spark, QUARANTINE, root))
    (
        lines.withColumn("pasta", _folder(F.col("cliente_id")))
        .hint("rebalance", "pasta")
        .sortWithinPartitions("pasta", "cliente_id", "data")
        .write.mode("overwrite")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#cliente_id", "true")
        .partitionBy("pasta")
        .parquet(path)
    )
    return path


def find_customer_lines(spark: SparkSession, path: str, customer_ids: Iterable[str]) -> DataFrame:
    """Every indexed line of the given customers; ids compare as exact text."""
    ids = sorted({i for i in customer_ids if i is not None})
    listed = spark.createDataFrame([(i,) for i in ids], "id string")
    folders = [r[0] for r in listed.select(_folder(F.col("id"))).distinct().collect()]
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return index.where(F.col("pasta").isin(folders) & F.col("cliente_id").isin(ids)).select(*COLUMNS)
