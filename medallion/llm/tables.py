"""Small pieces that the corpus operators share: table access, stored steps, salted joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.sources.workspace import fresh_root

MAPPED_ROWS = 250
MAPPED_BYTES = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, as ``id`` and ``text``; a null text is empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and lets the planner see the true
    size of a small table, so that it broadcasts it only when it is small.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "left", salts: int = 16
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per ``key``, with each key over several tasks.

    A key that holds a large part of ``rows`` would otherwise land in one task. Each
    lookup row is repeated once per salt, so ``lookup`` should be narrow.
    """
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    # Repeated by a join, not an explode, whose repeats Spark leaves out of its size estimate: it
    # would broadcast lookups that are small as compressed files but far too large in memory.
    right = lookup.crossJoin(rows.sparkSession.range(0, salts, 1, 1).select(F.col("id").cast("int").alias("_salt")))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def with_mapped(
    df: DataFrame, source: str, targets: dict[str, str], function: Callable[[list], Iterable[list]], drop: bool = False
) -> DataFrame:
    """``df`` with the columns ``targets`` (name and SQL type), computed from ``source`` by a Python function.

    The function gets the values of up to a few hundred rows at a time, fewer where they are long,
    whatever Spark's batch size is, and returns a list per target. So a worker holds little more
    than one batch. Columns that are named like a target are replaced, and ``drop`` leaves out ``source``.
    """
    kept = [c for c in df.columns if c not in targets and not (drop and c == source)]
    schema = T.StructType([*df.select(*kept).schema, *(T.StructField(n, T.DataType.fromDDL(k)) for n, k in targets.items())])
    types = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(source)
            ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                rows = min(MAPPED_ROWS, max(1, int(np.searchsorted(ends, before + MAPPED_BYTES)) - start))
                part = batch.slice(start, rows)
                made = function(part.column(source).to_pylist())
                values = [pa.array(v, types[k]) for v, k in zip(made, targets.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *values], [*kept, *targets])
                start += rows

    return df.mapInArrow(run, schema)
