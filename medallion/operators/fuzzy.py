"""Finding the nearest known keys of mistyped ones.

Two texts that are at most two edits apart have a text in common that is left of each after
deleting at most two characters. Each key is therefore listed under a hash of every text that
such deletions leave of it, and only keys that meet there are compared. This suits short keys, as
the list grows with the square of a key's length, but not with the number of known keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2


def _without_one(text: Column) -> Column:
    """Every text that is left after deleting one character."""
    size = F.char_length(text)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))


def deletions(text: Column) -> Column:
    """Hashes of the text and of all that is left of it after one or two deletions, each once."""
    once = _without_one(text)
    twice = F.flatten(F.transform(once, _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda x: F.xxhash64(x)))


def nearest_keys(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(key, suggestion, edits): for each unknown key the known ones that are fewest edits away, at most two.

    Both frames have one text column and may repeat keys, which changes nothing. An edit inserts,
    deletes or replaces one character. All ties are returned; keys with none so near, and nulls, aren't.
    """

    def listed(df: DataFrame, name: str) -> DataFrame:
        keys = df.toDF(name).dropna().distinct()
        return keys.select(name, F.explode(deletions(F.col(name))).alias("left"))

    pairs = listed(unknown, "key").join(listed(known, "suggestion"), "left").select("key", "suggestion").distinct()
    edits = F.levenshtein("key", "suggestion", MOST_EDITS)
    near = pairs.withColumn("edits", edits).where("edits > 0")
    # A key has no more rows here than known keys around it.
    fewest = F.min("edits").over(Window.partitionBy("key"))
    return near.withColumn("fewest", fewest).where("edits = fewest").drop("fewest")
