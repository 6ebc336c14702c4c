"""Loading the landed tables from a folder of Parquet files.

Each table is a ``<name>.parquet`` file or folder inside the given folder.
Only the columns a job needs are selected, so Parquet column pruning applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from medallion.plans.sales import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class BatchInputs:
    """The three landed inputs of the sales batch."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pedidos_raw").select(*ORDER_COLUMNS)


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clientes_raw").select(*CUSTOMER_COLUMNS)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "produtos_raw").select(*PRODUCT_COLUMNS)


def batch_inputs(spark: SparkSession, tables_dir: str) -> BatchInputs:
    return BatchInputs(
        orders=orders(spark, tables_dir),
        customers=customers(spark, tables_dir),
        products=products(spark, tables_dir),
    )
