"""Registering the six layers as partitioned Spark SQL tables.

The DDL is generated from the table specs, so the catalog reads the files with
exactly the schema and options the writers used. Tables are external: they
point at the layer folders and dropping them never touches the data. A newly
written partition becomes visible after :func:`rediscover_partitions`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.sources.tables import ALL_TABLES, TableSpec


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_ddl(spec: TableSpec, root: str, database: str) -> str:
    cols = ", ".join(
        f"{_ident(f.name)} {f.dataType.simpleString()}" for f in spec.full_schema.fields
    )
    opts = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in spec.read_options.items())
    options = f" OPTIONS ({opts})" if opts else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(spec.name)} ({cols}) "
        f"USING {spec.fmt}{options} PARTITIONED BY ({_ident(spec.partition_col)}) "
        f"LOCATION {_literal(spec.location(root))}"
    )


def register_tables(spark: SparkSession, root: str, database: str, written: Iterable[str] | None = None) -> None:
    """Create the namespace and the six tables if absent, then make their partitions visible.

    ``written`` names the dates that the caller has just written to all six layers. Tables that
    were registered before then get only these partitions, so the cost of a daily run doesn't
    grow with the history; without it, all partitions are looked up. Running it again changes nothing.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_ident(database)} "
        f"LOCATION {_literal(root.rstrip('/') + '/_catalog/' + database + '.db')}"
    )
    dates = None if written is None else sorted(written)
    for spec in ALL_TABLES:
        known = spark.catalog.tableExists(f"{_ident(database)}.{_ident(spec.name)}")
        spark.sql(table_ddl(spec, root, database))
        if known and dates is not None:
            _add_partitions(spark, database, spec, dates)
        else:
            _find_partitions(spark, database, spec)


def _add_partitions(spark: SparkSession, database: str, spec: TableSpec, dates: list[str]) -> None:
    name = f"{_ident(database)}.{_ident(spec.name)}"
    if dates:
        parts = " ".join(f"PARTITION ({_ident(spec.partition_col)} = {_literal(d)})" for d in dates)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(name)


def _find_partitions(spark: SparkSession, database: str, spec: TableSpec) -> None:
    name = f"{_ident(database)}.{_ident(spec.name)}"
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def rediscover_partitions(spark: SparkSession, database: str) -> None:
    """Add partitions written since registration and refresh cached file listings."""
    for spec in ALL_TABLES:
        _find_partitions(spark, database, spec)


def refresh_tables(spark: SparkSession, database: str, specs: Iterable[TableSpec]) -> None:
    """Forget cached file listings of tables whose partitions were replaced."""
    for spec in specs:
        spark.catalog.refreshTable(f"{_ident(database)}.{_ident(spec.name)}")


def table(spark: SparkSession, database: str, spec: TableSpec) -> DataFrame:
    return spark.table(f"{_ident(database)}.{_ident(spec.name)}")


def partitions(spark: SparkSession, database: str) -> DataFrame:
    """(tabela, particao): every partition value visible through the catalog."""
    frames = [
        spark.sql(f"SHOW PARTITIONS {_ident(database)}.{_ident(spec.name)}").select(
            F.lit(spec.name).alias("tabela"),
            F.regexp_extract(F.col("partition"), r"^[^=]+=(.*)$", 1).alias("particao"),
        )
        for spec in ALL_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
