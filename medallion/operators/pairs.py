"""Counting which items occur together in the same baskets.

Pairs are made by joining each basket with itself, so a basket of ``n`` items gives ``n * n / 2``
pairs, all of which belong to the result. To keep one very large basket from becoming one very
long task, its items are dealt into blocks, and every pair of blocks is joined on its own. Pairs
are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 500


def count_pairs(baskets: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_a, item_b, together): in how many baskets two different items occur, ``item_a`` before ``item_b``.

    ``baskets`` holds each item of a basket once. Rows with a null basket or item are ignored.
    """
    rows = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    # Only baskets that need several blocks are listed, which are few and short rows.
    large = rows.groupBy("basket").agg(F.ceil(F.count("*") / block_items).alias("blocks")).where("blocks > 1")
    rows = rows.join(large, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda k: F.struct(F.least("own", k).alias("low"), F.greatest("own", k).alias("high")),
    )
    rows = rows.select("basket", "item", "own", F.explode(cells).alias("cell")).select("basket", "item", "own", "cell.*")
    a, b = rows.alias("a"), rows.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("basket", "low", "high")]
    # Items of the same block meet in that block's own cell only.
    once = (F.col("a.own") == F.col("b.own")) == (F.col("a.low") == F.col("a.high"))
    pairs = a.join(b, [*same_cell, F.col("a.item") < F.col("b.item"), once])
    return pairs.groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(F.count("*").alias("together"))
