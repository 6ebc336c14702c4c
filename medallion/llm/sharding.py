"""Even shards of a corpus through a fixed number of virtual slots.

Records are hashed into ``SLOTS`` slots that never change. A small versioned map, one row
per slot, says which shard each slot belongs to. Bytes are aggregated per slot, and
rebalancing edits the map: it moves whole slots from the fullest to the emptiest shards,
so most records stay where they are when shards are added or sizes drift.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.llm.tables import read_table
from medallion.sources.workspace import fresh_root

SLOTS = 16_384
MAP_SCHEMA = "version int, slot int, shard int, bytes long, rows long"


def slot_of(*cols: Column) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(SLOTS)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """(slot, bytes, rows) for records with ``slot`` and ``size``; at most one row per slot."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def balance(totals: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot, with nearly equal bytes.

    Slots keep their ``current`` shard as long as it holds no more than an even share; the
    rest, largest first, go to the shard with the fewest bytes.
    """
    even = sum(totals.values()) / shards
    filled, placed = [0] * shards, {}
    order = sorted(range(SLOTS), key=lambda s: (-totals.get(s, 0), s))
    for slot in order if current else ():
        shard = current[slot]
        if shard < shards and filled[shard] + totals.get(slot, 0) <= even:
            placed[slot] = shard
            filled[shard] += totals.get(slot, 0)
    heap = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(heap)
    for slot in order:
        if slot not in placed:
            size, placed[slot] = heap[0]
            heapq.heapreplace(heap, (size + totals.get(slot, 0), placed[slot]))
    return placed


def write_map(records: DataFrame, path: str, shards: int) -> DataFrame:
    """Add a version to the slot map under ``path``, edited from its latest one, and return that version.

    The map has ``SLOTS`` rows per version, whatever the size of the data.
    """
    spark = records.sparkSession
    totals = {r["slot"]: (r["bytes"], r["rows"]) for r in slot_totals(records).collect()}
    spark.createDataFrame([], MAP_SCHEMA).write.mode("append").parquet(path)
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    last = stored.agg(F.max("version")).first()[0] or 0
    current = {r["slot"]: r["shard"] for r in stored.where(F.col("version") == last).collect()}
    placed = balance({s: b for s, (b, _) in totals.items()}, shards, current)
    rows = [(last + 1, s, shard, *totals.get(s, (0, 0))) for s, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == last + 1)


def shard_records(
    df: DataFrame, map_path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, size, text_crc32, shard, slot, position) for each row.

    ``size`` is the UTF-8 length of the text plus one (a null text has none), and
    ``position`` numbers the rows of a shard from 0 without gaps. Null ids and repeated
    rows are placed like any others; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = df.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("slot", slot_of(F.col("id"), F.col("text_crc32")))
    slots = write_map(records, map_path, shards)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("slot").orderBy("id", "text_crc32", "size")
    numbered = records.withColumn("number", F.row_number().over(within))
    return numbered.join(F.broadcast(offsets), "slot").select(
        "id", "size", "text_crc32", "shard", "slot", (F.col("first") + F.col("number") - 1).alias("position")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = shard_records(read_table(spark, tables_dir, "documents"), fresh_root(spark, "slot-map"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
