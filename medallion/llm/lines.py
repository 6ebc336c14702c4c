"""Delete runs of lines that already occurred earlier in the corpus.

A run counts from three lines or fifty words on. The shortest such windows that begin and
that end at each line are taken, blank lines aside, so that every line of a repeated run is in
a window that lies within the run. In each window the line with the smallest hash is its
fingerprint, so equal windows have equal fingerprints, and windows whose fingerprint occurs at
one place only go. The others are joined by their lines to the first place that has them. A
match is extended both ways by the matched windows that overlap it, up to the whole repeated
run, and the later run is deleted. Documents are ordered by id. The first place of a line is
never deleted, so no line vanishes from the corpus.

Everything runs in DataFrame expressions, whose work grows with the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.tables import read_table, salted_lookup, stored


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row even where it is used in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbers(first: int, last: Column) -> Column:
    """first..last, or an empty array when there are none."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _lengths(words: Column, run_lines: int, run_words: int, forward: bool) -> Column:
    """Number of lines of the shortest window that begins (or ends) at each line, null where it doesn't fit."""

    def length(i: Column) -> Column:
        def part(k: Column) -> Column:
            return F.slice(words, i, k) if forward else F.slice(words, F.greatest(i - k + 1, F.lit(1)), F.least(k, i))

        too_short = F.filter(
            F.array(*map(F.lit, range(1, run_lines))),
            lambda k: F.aggregate(part(k), F.lit(0), lambda a, x: a + x) < run_words,
        )
        room = F.size(words) - i + 1 if forward else i
        return _let(F.size(too_short) + 1, lambda n: F.when(n <= room, n))

    return F.transform(_numbers(1, F.size(words)), length)


def _windows(hashes: Column, forward: Column, backward: Column) -> Column:
    """(start, n, hash, at, run) for each different window: its lines, its fingerprint and that one's line, a hash of all."""

    def window(start: Column, n: Column) -> Column:
        lines = F.slice(hashes, start, n)
        least = F.array_min(lines)
        at = start + F.array_position(lines, least).cast("int") - 1
        return F.struct(start.alias("start"), n.alias("n"), least.alias("hash"), at.alias("at"), F.xxhash64(lines).alias("run"))

    begun = F.transform(forward, lambda n, i: F.when(n.isNotNull(), window(i + 1, n)))
    # One that begins and ends like a window of the other kind is the same.
    ended = F.transform(
        backward, lambda n, i: F.when(n.isNotNull() & ~F.get(forward, i - n + 1).eqNullSafe(n), window(i - n + 2, n))
    )
    return F.filter(F.concat(begun, ended), lambda w: w.isNotNull())


def repeated_lines(lines: DataFrame, run_lines: int = 3, run_words: int = 50) -> DataFrame:
    """(id, version, lines): positions to delete, for each document of ``lines`` that has any.

    ``lines`` has one row per document: ``id``, ``version``, and for each of its lines the
    hash in ``hashes`` and the number of words in ``words``.
    """
    for name, forward in (("forward", True), ("backward", False)):
        lines = lines.withColumn(name, _lengths(F.col("words"), run_lines, run_words, forward))
    windows = _windows(F.col("hashes"), F.col("forward"), F.col("backward"))
    windows = stored(lines.select("id", "version", F.inline(windows)), "windows")
    fingerprint = F.xxhash64("id", "version", "at")
    recurring = windows.groupBy("hash").agg(F.min(fingerprint).alias("a"), F.max(fingerprint).alias("b")).where("a != b")
    place = F.struct("id", "version", "start")
    windows = salted_lookup(windows, recurring.select("hash"), "hash", place, "inner", salts=4)
    first = windows.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("windows")).where("windows > 1")
    later = salted_lookup(windows, first.select("run", "first"), "run", place, "inner", salts=4).where(F.col("first") < place)
    covered = later.select("id", "version", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("line"))
    return covered.groupBy("id", "version").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_lines: int = 3, run_words: int = 50
) -> DataFrame:
    """``df`` with later repeated runs of lines taken out of its text. White space around lines doesn't count.

    A run has ``run_lines`` lines (two at least) or ``run_words`` words, separated by spaces;
    shorter repeats stay. A null text stays null, and a document of which nothing is left gets
    an empty text. Rows that repeat an id and text count as one document. Null ids come first
    in the order. All columns are returned, with their types and order; their names may be any.
    """
    names = [f"c{k}" for k in range(len(df.columns))]
    id_name, text_name = names[df.columns.index(id_col)], names[df.columns.index(text_col)]
    rows = df.toDF(*names).withColumn("version", F.xxhash64(text_name))
    split = F.split(F.col(text_name), "\n")
    shown = F.filter(F.transform(split, _trimmed), lambda x: x != "")
    lines = rows.select(F.col(id_name).alias("id"), "version", shown.alias("shown")).select(
        "id",
        "version",
        F.transform("shown", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("shown", lambda x: F.length(x) - F.length(F.translate(x, " ", "")) + 1).alias("words"),
    )
    lines = stored(lines.where("size(hashes) > 0").distinct(), "lines")
    deleted = stored(repeated_lines(lines, run_lines, run_words), "repeated")
    deleted = deleted.select(F.col("id").alias("deleted_id"), F.col("version").alias("deleted_version"), F.col("lines"))
    same = F.col("deleted_id").eqNullSafe(F.col(id_name)) & (F.col("version") == F.col("deleted_version"))
    # Joined by a merge at every size, so that what a run needs grows evenly with its input.
    joined = rows.join(deleted.hint("merge"), same, "left")

    def without(all_lines: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.size(all_lines))
        shown = F.filter(numbers, lambda i: _trimmed(F.get(all_lines, i - 1)) != "")
        gone = _let(shown, lambda at: F.transform("lines", lambda k: F.get(at, k - 1)))
        return F.array_join(F.transform(F.array_except(numbers, gone), lambda i: F.get(all_lines, i - 1)), "\n")

    text = F.when(F.col("lines").isNull(), F.col(text_name)).otherwise(_let(split, without))
    return joined.withColumn(text_name, text).select(*names).toDF(*df.columns)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that occurred earlier, and its line count."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
