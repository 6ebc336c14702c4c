"""Joining facts to daily dimension snapshots.

A snapshot may hold the same key more than once. Enrichment must multiply a
fact by every copy of its key, while a foreign-key check must not multiply
anything. :func:`join_snapshot` serves both from one join: each snapshot row is
numbered within its key (``1..n``), so the enriched rows keep every copy and
the check keeps only copy 1 (or the unmatched row, whose number is null).

Scale notes: the snapshot is shuffled twice, once to number its rows and once for
the join, so that adaptive execution can split a hot fact key over several tasks.
The fact side is shuffled once, by the key, unless the snapshot is small enough
for Spark's size-checked broadcast. Where only the existence of keys matters,
:func:`medallion.plans.quality.tag_orders` moves less data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def number_copies(snapshot: DataFrame, keys: list[str], copy_col: str) -> DataFrame:
    """Number the rows sharing each key ``1..n``; rows with a null key are dropped.

    The numbering is deterministic: rows are ordered by all their other columns.
    Which of several identical rows gets which number does not matter, since
    they are identical.
    """
    others = [c for c in snapshot.columns if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in others] or [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return snapshot.where(_all_not_null(keys)).withColumn(copy_col, F.row_number().over(w))


def dealt_anew(keys: list[str]) -> Column:
    """A join column that is always 0, but makes Spark shuffle both sides for the join itself.

    Otherwise a side that was grouped by the keys before keeps its partitions, and adaptive
    execution can't split the facts of a hot key. Equal values take hardly any room in a shuffle.
    """
    return F.pmod(F.hash(*keys), F.lit(1))


def join_snapshot(facts: DataFrame, snapshot: DataFrame, keys: list[str], copy_col: str) -> DataFrame:
    """Left join ``facts`` to every snapshot row with equal keys.

    A fact whose key matches ``n`` snapshot rows yields ``n`` rows with
    ``copy_col`` = 1..n; a fact with no match (or a null key) yields one row
    with ``copy_col`` null and null snapshot columns. Matching is exact text.
    """
    numbered = number_copies(snapshot, keys, copy_col).withColumn("_dealt", dealt_anew(keys))
    joined = facts.withColumn("_dealt", dealt_anew(keys)).join(numbered, on=[*keys, "_dealt"], how="left")
    return joined.drop("_dealt")


def first_copy(copy_cols: list[str]) -> Column:
    """True on the one row per fact that the foreign-key check keeps."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c), F.lit(1)) == 1 for c in copy_cols])


def key_counts(snapshot: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Number of snapshot rows per non-null key (partial aggregation first)."""
    return snapshot.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
