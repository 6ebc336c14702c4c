"""As-of join: each fact meets the latest version of its key that is not younger than the fact.

Versions and the moments that facts ask about are merged into one sorted sequence per key, and
the last version is carried forward along it, so no fact is compared with a range of versions.
Only the different moments of a key take part in this, not its facts: the sequence of a hot key
is as long as the calendar, however many facts it has. The facts then meet their version in a
plain equality join over key and moment, which adaptive execution can split where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(facts: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, values: list[str]) -> DataFrame:
    """Inner join of ``facts`` with the ``values`` of the latest version whose ``since`` is ``at`` or earlier.

    ``versions`` has one row per ``keys`` and ``since``. A version with null values still counts
    as the latest one. Facts without such a version, or with a null key or ``at``, are left out;
    other facts come back as often as they occur, with the columns ``values`` added.
    """
    version = F.struct(*values)
    asked = facts.select(*keys, F.col(at).alias("_at")).dropna().distinct().withColumn("_version", F.lit(None))
    known = versions.select(*keys, F.col(since).alias("_at"), version.alias("_version")).dropna(subset=keys)
    # The frame of an ordered window holds all rows of the same moment, so a version of that day is seen.
    carried = F.last("_version", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_at"))
    merged = known.unionByName(asked.select(*keys, "_at", F.col("_version").cast(known.schema["_version"].dataType)))
    # The hash makes Spark deal both sides anew, by key and moment, so that a hot key is spread.
    spread = F.xxhash64(*keys, "_at")
    found = merged.withColumn("_found", carried).where("_version is null and _found is not null")
    found = found.select(*keys, "_at", "_found", spread.alias("_spread"))
    rows = facts.withColumn("_at", F.col(at)).withColumn("_spread", spread)
    joined = rows.join(found, [*keys, "_at", "_spread"])
    return joined.select(*facts.columns, *(F.col(f"_found.{v}").alias(v) for v in values))
