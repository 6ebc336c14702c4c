"""Top-k rows per group without sending a whole group to one task.

A plain ``row_number()`` window over the group key puts every row of a group
in one task, so one state holding a third of all customers would be ranked by
a single task. Here rows are first spread over ``buckets`` sub-groups by a
hash of their identity, the top ``k`` of each sub-group is kept, and only those
``k * buckets`` survivors per group meet in the final ranking. The result is
exact: the global top ``k`` of a group is always inside the union of its
sub-groups' top ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str,
    spread_cols: list[str],
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order within a group (end it with a unique
    tie-break) so the numbering has no ties. ``spread_cols`` identify a row
    within its group and drive the bucket hash.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(buckets))
    partial = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return partial.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition; the numbering then runs over
    those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
