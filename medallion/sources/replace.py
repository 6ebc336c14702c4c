"""Replacing partitions of several layers as one step that survives a stop.

The new partitions are first written to a folder of their own under the lake, then an entry in
a log makes the step binding, and only then are the layers overwritten. A run that stops before
the entry has changed nothing; one that stops after it is finished by :func:`finish_replacements`,
which writes the same partitions again. Every job that changes stored layers calls it first.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.sources.lake import clear_partition, write_layer
from medallion.sources.tables import ALL_TABLES, TableSpec

LOG_FOLDER = "_control/replacements"
NEW_FOLDER = "_control/new_partitions"
LOG_SCHEMA = "step string, state string, logged_at timestamp, layer string, dates array<string>"
# States of a step, in order. An emptied step no longer holds a copy of any row.
BINDING, WRITTEN, EMPTIED = "binding", "written", "emptied"


def read_log(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The rows of an append-only log, none if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def append_log(spark: SparkSession, path: str, schema: str | T.StructType, rows: Iterable[tuple]) -> None:
    """Add all rows or, if stopped, none: they are written as one file."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)


def _log_state(spark: SparkSession, root: str, step: str, state: str, layers: dict[str, list[str]]) -> None:
    now = datetime.datetime.now(datetime.timezone.utc)
    rows = [(step, state, now, layer, dates) for layer, dates in layers.items()]
    append_log(spark, f"{root.rstrip('/')}/{LOG_FOLDER}", LOG_SCHEMA, rows)


def _new_rows(root: str, step: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{NEW_FOLDER}/{step}/{layer}"


def replace_partitions(
    spark: SparkSession, root: str, changes: list[tuple[TableSpec, DataFrame, list[str]]]
) -> None:
    """Give each layer new contents for the dates listed with it; a date without rows becomes empty.

    A frame may read the partitions that it replaces, and those of layers listed before it.
    """
    step = uuid.uuid4().hex
    changes = [(spec, df, dates) for spec, df, dates in changes if dates]
    if not changes:
        return
    for spec, df, dates in changes:
        chosen = df.select(*spec.columns, spec.partition_col).where(F.col(spec.partition_col).isin(dates))
        chosen.write.parquet(_new_rows(root, step, spec.name))
    _log_state(spark, root, step, BINDING, {spec.name: dates for spec, _, dates in changes})
    finish_replacements(spark, root)


def finish_replacements(spark: SparkSession, root: str) -> None:
    """Carry out every step that is binding but wasn't finished, oldest first."""
    log = read_log(spark, f"{root.rstrip('/')}/{LOG_FOLDER}", LOG_SCHEMA)
    steps = log.groupBy("step").agg(
        F.collect_set("state").alias("states"),
        F.min("logged_at").alias("since"),
        F.map_from_entries(F.collect_set(F.struct("layer", "dates"))).alias("layers"),
    )
    # Usually none: a finished step isn't listed.
    for step in steps.where(~F.array_contains("states", EMPTIED)).orderBy("since").collect():
        layers = step["layers"]
        if WRITTEN not in step["states"]:
            for spec in (s for s in ALL_TABLES if s.name in layers):
                _overwrite(spark, root, spec, _new_rows(root, step["step"], spec.name), layers[spec.name])
            _log_state(spark, root, step["step"], WRITTEN, layers)
        for spec in (s for s in ALL_TABLES if s.name in layers):
            empty = spark.createDataFrame([], spec.full_schema)
            empty.write.mode("overwrite").parquet(_new_rows(root, step["step"], spec.name))
        _log_state(spark, root, step["step"], EMPTIED, layers)


def _overwrite(spark: SparkSession, root: str, spec: TableSpec, path: str, dates: list[str]) -> None:
    rows = spark.read.schema(spec.full_schema).parquet(path)
    filled = {r[0]: r[1] for r in rows.groupBy(spec.partition_col).count().collect()}
    write_layer(rows, spec, root, rows=sum(filled.values()))
    for d in sorted(set(dates) - set(filled)):
        clear_partition(spark, spec, root, d)
