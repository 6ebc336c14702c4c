"""Versioned histories of daily snapshots and latest-landing upserts.

Snapshot dates are the distinct dates of a snapshot table, in order; two dates
are consecutive when they are adjacent in that list. The list is one row per
day the table was loaded, so it is tiny next to the table and is broadcast.

A *version* is an exact row (nulls equal to nulls). A *run* is a maximal
stretch of consecutive snapshot dates that all hold the version. Runs are found
with the gaps-and-islands trick: within one version, ``index - row_number``
is constant over consecutive dates. The window groups one version, which holds
at most one row per snapshot date, so no group grows with the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.dates import max_iso_date, min_iso_date


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def snapshot_index(snapshots: DataFrame, date_col: str) -> DataFrame:
    """(date, _i): each distinct snapshot date with its position 1..n."""
    dates = snapshots.select(date_col).distinct()
    return dates.withColumn("_i", F.row_number().over(Window.orderBy(date_col)))


def version_runs(snapshots: DataFrame, key_col: str, version_cols: list[str], date_col: str) -> DataFrame:
    """One row per run of a version: version columns, valido_de, valido_ate, atual."""
    idx = snapshot_index(snapshots, date_col)
    versions = (
        snapshots.where(F.col(key_col).isNotNull())
        .select(*version_cols, date_col)
        .distinct()
        .join(F.broadcast(idx), date_col)
    )
    w = Window.partitionBy(*version_cols).orderBy("_i")
    runs = (
        versions.withColumn("_run", F.col("_i") - F.row_number().over(w))
        .groupBy(*version_cols, "_run")
        .agg(
            min_iso_date(F.col(date_col)).alias("valido_de"),
            max_iso_date(F.col(date_col)).alias("valido_ate"),
            F.max("_i").alias("_end"),
        )
    )
    n_dates = idx.agg(F.max("_i").alias("_n"))
    return (
        runs.crossJoin(F.broadcast(n_dates))
        .withColumn("atual", F.col("_end") == F.col("_n"))
        .select(*version_cols, "valido_de", "valido_ate", "atual")
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key_col: str,
    version_cols: list[str],
    date: str,
    last_merged: str | None,
) -> DataFrame:
    """Fold the snapshot of ``date`` into a stored history whose last date is ``last_merged``.

    Versions still open on ``last_merged`` and present again are extended to
    ``date``; the others stay closed; new versions open on ``date``. A date at
    or before ``last_merged`` was already merged, so the history is returned
    unchanged, which makes re-merging idempotent.
    """
    if last_merged is not None and date <= last_merged:
        return history
    snap = snapshot.where(F.col(key_col).isNotNull()).select(*version_cols).distinct()
    h = history.alias("h")
    s = snap.alias("s")
    open_now = F.col("h.valido_ate") == F.lit(last_merged) if last_merged else F.lit(False)
    matched = h.join(s, _null_safe_equal(h, s, version_cols) & open_now, "left").select(
        *[F.col(f"h.{c}") for c in version_cols],
        F.col("h.valido_de"),
        # The first version column is the key, never null in a snapshot version,
        # so a non-null key on the snapshot side means the version continues.
        F.when(F.col(f"s.{version_cols[0]}").isNotNull(), F.lit(date))
        .otherwise(F.col("h.valido_ate"))
        .alias("valido_ate"),
    )
    fresh = s.join(h.where(open_now), _null_safe_equal(s, h, version_cols), "left_anti").select(
        *version_cols, F.lit(date).alias("valido_de"), F.lit(date).alias("valido_ate")
    )
    return matched.unionByName(fresh).withColumn("atual", F.col("valido_ate") == F.lit(date))


def latest_landing(current: DataFrame, landing: DataFrame, key_cols: list[str], date_col: str) -> DataFrame:
    """Upsert a landing into the current table: per key keep only its latest date's rows.

    Rows of the landed dates are replaced first, so merging a date twice
    changes nothing, and the outcome does not depend on the merge order.
    Keys compare with null equal to null. The latest date per key comes from
    a grouped aggregation (computed partially before the shuffle) and is
    joined back on the key.
    """
    landed_dates = landing.select(date_col).distinct()
    kept = current.join(F.broadcast(landed_dates), date_col, "left_anti").select(*landing.columns)
    rows = kept.unionByName(landing)
    # Rows without an ISO date are older than any with one, and stay where a key has no other.
    latest = rows.groupBy(*key_cols).agg(max_iso_date(F.col(date_col)).alias("_latest"))
    r = rows.alias("r")
    m = latest.alias("m")
    cond = _null_safe_equal(r, m, key_cols) & (
        F.col("m._latest").isNull() | (F.col(f"r.{date_col}") == F.col("m._latest"))
    )
    return r.join(m, cond, "left_semi")
