"""Reading and writing the partitioned layers under one root folder.

Each layer lives at ``<root>/<folder>/<partition_col>=<date>/``. Writes replace
only the partitions present in the written data (dynamic partition overwrite,
set per write, never as a session setting), so a rerun of one date leaves every
other date untouched. A date whose new result is empty is replaced by an empty
partition that keeps the table schema, so old rows never survive a rerun.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.sources.tables import TableSpec


# From this many rows on, a write has enough rows for each partition that one of its tasks meets, so
# gathering them first would only move all rows once more. So many are written by 16 tasks.
LARGE_WRITE_ROWS = 8_000_000


def write_layer(df: DataFrame, spec: TableSpec, root: str, append: bool = False, rows: int = 0) -> None:
    """Write ``df`` partitioned by the spec's partition column.

    Only the partitions that receive rows are replaced; with ``append`` they keep their
    rows and get these in addition. Rows are first gathered by
    partition value, and large values split, so that each partition gets few files; not so
    where ``rows``, their number if it is known, is large.
    """
    df = df.select(*spec.columns, spec.partition_col)
    if rows < LARGE_WRITE_ROWS:
        df = df.hint("rebalance", spec.partition_col)
    else:
        df = df.coalesce(16 * rows // LARGE_WRITE_ROWS)
    (
        df.write.format(spec.fmt)
        .options(**spec.write_options)
        .option("partitionOverwriteMode", "dynamic")
        .mode("append" if append else "overwrite")
        .partitionBy(spec.partition_col)
        .save(spec.location(root))
    )


def write_partition(df: DataFrame, spec: TableSpec, root: str, value: str) -> None:
    """Replace one partition folder with the rows of ``df`` (data columns only).

    An empty ``df`` leaves an empty partition that keeps the schema.
    """
    (
        df.select(*spec.columns)
        .write.format(spec.fmt)
        .options(**spec.write_options)
        .mode("overwrite")
        .save(spec.partition_location(root, value))
    )


def clear_partition(spark: SparkSession, spec: TableSpec, root: str, value: str) -> None:
    """Replace one partition with an empty one that keeps the schema."""
    write_partition(spark.createDataFrame([], spec.schema), spec, root, value)


def empty_layer(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.full_schema)


def read_layer(
    spark: SparkSession,
    spec: TableSpec,
    root: str,
    values: Iterable[str] | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Read a stored layer with its declared schema, never an inferred one.

    ``values`` restricts the partitions read (partition pruning happens at the
    scan). ``with_files`` adds each row's source file path and size. A layer
    that was never written reads as empty.
    """
    try:
        df = (
            spark.read.format(spec.fmt)
            .schema(spec.full_schema)
            .options(**spec.read_options)
            .load(spec.location(root))
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = empty_layer(spark, spec)
        if with_files:
            df = df.withColumn("file_path", F.lit(None).cast("string")).withColumn(
                "file_size", F.lit(None).cast("bigint")
            )
        return _restrict(df, spec, values)
    if with_files:
        df = df.select(
            *spec.full_schema.fieldNames(),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        )
    return _restrict(df, spec, values)


def _restrict(df: DataFrame, spec: TableSpec, values: Iterable[str] | None) -> DataFrame:
    if values is None:
        return df
    return df.where(F.col(spec.partition_col).isin(list(values)))
