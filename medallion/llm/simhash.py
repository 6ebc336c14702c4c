"""Near-duplicate documents by SimHash, compared exactly in tiles.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints within the
allowed number of differing bits are linked, and linked documents form a group.

Cut into ``distance + 1`` bands, two linked fingerprints agree on at least one band, so
only fingerprints that share a band are compared. Each such set is compared exactly in
tiles, with exclusive-or and bit counts, and a tile pair whose population counts differ
by more than the distance is skipped. A set larger than ``tile_rows`` is cut into slices
and each pair of slices is compared by a task of its own. Inside a set only a spanning
forest of the links is kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.components import connected_components
from medallion.llm.tables import id_and_text, read_table, salted_lookup, stored

TILE = 2048


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; zero for a text without words.

    A to Z are lower-cased, words are separated by ASCII white space, and a text with
    fewer words than a shingle counts as one shingle. A bit is set if it is set in over
    half of the shingles' hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    else:
        joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1]
        digest = xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[shingle_words - 1 :].tolist())], np.uint64
        )
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) for each row, ``fp`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return id_and_text(df, id_col, text_col).select("id", of("text").alias("fp"))


def spanning_links(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two index arrays) that connect all of ``fps`` within ``distance`` bits of each other.

    A search from row to row: the rows reached last are compared, tile by tile, with the
    rows not reached yet, so that a row leaves the comparison as soon as it has a link.
    """
    order = np.argsort(np.bitwise_count(fps), kind="stable")
    values, ones = fps[order], np.bitwise_count(fps[order]).astype(np.int16)
    left = np.arange(len(fps))
    froms, tos = [], []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            reached = np.full(len(left), -1)
            for i in range(0, len(front), TILE):
                rows = front[i : i + TILE]
                lo, hi = ones[rows].min() - distance, ones[rows].max() + distance
                first, last = np.searchsorted(ones[left], (lo, hi + 1))
                for j in range(first, last, TILE):
                    cols = left[j : min(j + TILE, last)]
                    near = np.bitwise_count(values[rows][:, None] ^ values[cols][None, :]) <= distance
                    hit = near.any(axis=0)
                    reached[j : j + len(cols)][hit] = rows[near[:, hit].argmax(axis=0)]
            hit = reached >= 0
            froms.append(reached[hit])
            tos.append(left[hit])
            front, left = left[hit], left[~hit]
    if not froms:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return order[np.concatenate(froms)], order[np.concatenate(tos)]


def _compare_sets(distance: int):
    """Compare each run of rows with the same ``cell``; sets may span Arrow batches."""

    def links(cell_fps: np.ndarray, cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fps, first = np.unique(cell_fps, return_index=True)
        a, b = spanning_links(fps.view(np.uint64), distance)
        return cell_ids[first[a]], cell_ids[first[b]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            edges, rest = _by_cell(rows, links, final=False)
            yield edges
        if rest is not None and len(rest):
            yield _by_cell(rest, links, final=True)[0]

    return compare


def _by_cell(rows: pd.DataFrame, links, final: bool) -> tuple[pd.DataFrame, pd.DataFrame | None]:
    cells, fps, ids = rows["cell"].to_numpy(), rows["fp"].to_numpy(), rows["first_id"].to_numpy()
    cuts = np.concatenate(([0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]))
    whole = len(cuts) - 1 if final else len(cuts) - 2
    found = [links(fps[a:b], ids[a:b]) for a, b in zip(cuts[:whole], cuts[1 : whole + 1]) if b - a > 1]
    a = np.concatenate([x for x, _ in found]) if found else np.empty(0, np.int64)
    b = np.concatenate([y for _, y in found]) if found else np.empty(0, np.int64)
    return pd.DataFrame({"a": a, "b": b}), None if final else rows.iloc[cuts[whole] :]


def near_duplicate_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 2,
    tile_rows: int = 20_000,
) -> DataFrame:
    """(id, fp, component) for each row of ``df``; ``component`` is the smallest id of its group.

    Ids are integers. A null text counts as empty; texts without words have fingerprint
    zero and are linked like any others. Rows with a null id keep a null component unless
    their fingerprint is linked to a row with an id. Repeated rows are returned as often
    as they occur. Other columns are ignored.
    """
    docs = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    distinct = docs.where("id is not null").groupBy("fp").agg(F.min("id").alias("first_id"))
    width, bands = 64 // (distance + 1), distance + 1
    keys = [
        F.struct(
            F.lit(k).alias("band"),
            (F.shiftrightunsigned("fp", k * width) if k == bands - 1 else
             F.shiftrightunsigned("fp", k * width).bitwiseAND((1 << width) - 1)).alias("value"),
        )
        for k in range(bands)
    ]
    rows = stored(distinct, "distinct").select("fp", "first_id", F.explode(F.array(*keys)).alias("key"))
    rows = rows.withColumn("set", F.xxhash64("key.band", "key.value")).drop("key")
    sizes = rows.groupBy("set").agg(F.count("*").alias("n")).where("n > 1")
    rows = salted_lookup(rows, sizes, "set", F.col("fp"), "inner", salts=4)
    slices = F.ceil(F.col("n") / F.lit(tile_rows))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), slices)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), slices - 1), lambda k: F.xxhash64("set", F.least(own, k), F.greatest(own, k))
    )
    cells = rows.select("fp", "first_id", F.explode(pairs).alias("cell"))
    edges = (
        cells.repartition(F.col("cell"))
        .sortWithinPartitions("cell")
        .mapInPandas(_compare_sets(distance), "a long, b long")
    )
    groups = connected_components(edges).select(F.col("node").alias("first_id"), "component")
    classes = distinct.join(groups, "first_id", "left").select(
        "fp", F.coalesce("component", "first_id").alias("component")
    )
    return salted_lookup(docs, stored(classes, "classes"), "fp", F.col("id")).select("id", "fp", "component")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
