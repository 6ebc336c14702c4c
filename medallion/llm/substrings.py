"""Remove every byte covered by a long string that also occurs elsewhere in the corpus.

Sorting all suffixes of a corpus brings equal strings together, but most suffixes match
nothing. So few are sorted, chosen by their content:

1. In every stretch of ``length`` bytes, the position with the smallest hash of the next
   ``GRAM`` bytes is an anchor. Equal stretches have their anchor at the same place.
2. Anchors whose hash occurs once in the corpus can't lie in a repeated string and go.
3. For the others, the text from the anchor on and the text before it, read backwards, form
   one suffix string. Tasks sort their suffixes and exchange them as front-coded runs; equal
   ones of a run are settled on the spot and send one representative. All suffixes with the
   same first bytes meet in one task, which merges the runs by a loser tree that never
   compares a known common prefix again.
4. From the common prefixes in both directions follows which stretches around an anchor
   occur elsewhere, and so the bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.lcpmerge import front_code, merge_runs
from medallion.llm.spanhash import prefix_sums, span_hashes
from medallion.llm.tables import id_and_text, read_table, stored

GRAM = 32
BUFFER = 1 << 20
CHUNK_ROWS = 50_000
AT_BITS = np.uint64((1 << 24) - 1)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, position, hash) of every anchor. Texts shorter than ``length`` have none."""
    found, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), BUFFER):
            piece = text[start : start + BUFFER + length - 1]
            pieces.append((number, start, piece))
            size += len(piece)
            if size >= BUFFER:
                found.append(_buffer_anchors(pieces, length))
                pieces, size = [], 0
    if pieces:
        found.append(_buffer_anchors(pieces, length))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _buffer_anchors(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
    sizes = np.array([len(p) for _, _, p in pieces])
    ends = np.cumsum(sizes)
    at = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(prefix_sums(data), at, at + GRAM)
    # The smallest hash of each window, and the first of equals: positions fill the low bits.
    width = length - GRAM + 1
    ranked = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    ranked[: len(hashes)] = (hashes & ~AT_BITS) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(hashes) - width + 1], ahead[width - 1 : len(hashes)])
    whole = np.ones(len(least), bool)
    for end in ends[:-1]:
        whole[max(0, end - length + 1) : end] = False
    chosen = np.unique((least[whole] & AT_BITS).astype(np.int64))
    piece = np.searchsorted(ends, chosen, "right")
    number, start = np.array([n for n, _, _ in pieces]), np.array([s for _, s, _ in pieces])
    return number[piece], chosen - (ends - sizes)[piece] + start[piece], hashes[chosen].view(np.int64)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint spans that cover the same positions; touching ones become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


def _suffix_runs(length: int):
    """Sorted, front-coded suffixes of each batch, and the spans settled within it."""
    before = length - GRAM

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for run, batch in enumerate(batches, task):
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            same: dict[tuple[bytes, int], list[tuple[int, int]]] = {}
            for row, places in enumerate(batch.column("places").to_pylist()):
                text = texts[row]
                for at in set(places):
                    key = text[at : at + length] + text[max(0, at - before) : at][::-1]
                    same.setdefault((key, min(at, before)), []).append((row, at))
            rows, settled = [], {}
            for (key, left), places in same.items():
                rows.append((key, left, *places[0]))
                if len(places) > 1 and len(key) >= length:
                    for row, at in places:
                        settled.setdefault(row, []).append((at - left, at + len(key) - left))
            rows.sort()
            coded = [
                c for _, group in groupby(rows, lambda r: r[0][:GRAM]) for c in front_code([r[0] for r in group])
            ]
            spans = [(row, *span) for row, s in settled.items() for span in merged_spans(np.array(s)).tolist()]
            source = pa.array([r[2] for r in rows] + [s[0] for s in spans], pa.int64())
            keys = np.frombuffer(b"".join(r[0][:GRAM] for r in rows), np.uint8)
            starts = np.arange(len(rows)) * GRAM
            grams = span_hashes(prefix_sums(keys), starts, starts + GRAM).view(np.int64) if rows else np.empty(0, np.int64)
            gap = [None] * len(spans)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(source),
                    batch.column("version").take(source),
                    pa.array(np.concatenate((grams, np.array([s[1] for s in spans], np.int64)))),
                    pa.array([run] * (len(rows) + len(spans)), pa.int64()),
                    pa.array([*range(len(rows)), *range(len(spans))], pa.int32()),
                    pa.array([c[0] for c in coded] + gap, pa.int32()),
                    pa.array([c[1] for c in coded] + gap, pa.binary()),
                    pa.array([r[1] for r in rows] + gap, pa.int32()),
                    pa.array([r[3] for r in rows] + [s[1] for s in spans], pa.int64()),
                    pa.array([None] * len(rows) + [s[2] for s in spans], pa.int64()),
                ],
                ["id", "version", "gram", "run", "number", "shared", "rest", "left", "start", "end"],
            )

    return runs


def repeated_offsets(keys: list[bytes], shared: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffix strings, how far before the anchor repeated stretches begin: least and most.

    ``shared`` is the prefix each string shares with the one before it and ``left`` the
    number of bytes that lie before its anchor. Where nothing repeats, most is -1.
    """
    n, before = len(keys), length - GRAM
    right = np.fromiter(map(len, keys), np.int64, n) - left
    backwards = np.zeros((n, -(-before // 8) * 8), np.uint8)
    for row, key in enumerate(keys):
        if left[row]:
            backwards[row, : left[row]] = np.frombuffer(key, np.uint8, left[row], right[row])
    order = np.lexsort(backwards.view(">u8").T[::-1])
    differ = backwards[order[1:]] != backwards[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), before)
    rank, least, most = np.empty(n, np.int64), np.full(n, length), np.full(n, -1)
    for offset in range(before + 1):
        fits = np.flatnonzero((left >= offset) & (right >= length - offset))
        if len(fits) < 2:
            continue
        rank[order] = np.concatenate(([0], np.cumsum(common < offset)))
        pair = rank[fits] * n + np.cumsum(shared < length - offset)[fits]
        by_pair = np.argsort(pair, kind="stable")
        equal = pair[by_pair][1:] == pair[by_pair][:-1]
        again = fits[by_pair[np.concatenate(([False], equal)) | np.concatenate((equal, [False]))]]
        least[again] = np.minimum(least[again], offset)
        most[again] = offset
    return least, most


def _merge_suffixes(length: int):
    """Merge the runs of each group of suffixes; returns the repeated spans of their documents."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        spans = rows[rows["rest"].isna()]
        rows = rows[rows["rest"].notna()]
        gram, run = rows["gram"].to_numpy(), rows["run"].to_numpy()
        cuts = np.flatnonzero((gram[1:] != gram[:-1]) | (run[1:] != run[:-1])) + 1
        firsts = [0, *cuts.tolist()] if len(rows) else []
        coded = list(zip(rows["shared"].astype(int).tolist(), rows["rest"].tolist()))
        runs = list(zip(firsts, [*firsts[1:], len(rows)]))
        keys, shared, source = [], [], []
        for _, group in groupby(runs, lambda r: gram[r[0]]):
            group = list(group)
            if group[0][0] + 1 == group[-1][1]:
                continue
            for k, at, key, common in merge_runs([coded[a:b] for a, b in group]):
                keys.append(key)
                shared.append(common)
                source.append(group[k][0] + at)
        if not keys:
            return spans[["id", "version", "start", "end"]]
        left = rows["left"].to_numpy(np.int64)[source]
        least, most = repeated_offsets(keys, np.array(shared), left, length)
        hit = most >= 0
        found = rows.iloc[np.array(source)[hit]][["id", "version", "start"]]
        found = found.assign(end=found["start"] + length - least[hit], start=found["start"] - most[hit])
        return pd.concat([spans[["id", "version", "start", "end"]], found]) if len(spans) else found

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = pd.concat(held)
                last = rows["gram"].to_numpy() == rows["gram"].iloc[-1]
                if not last.all():
                    yield settle(rows[~last])
                held = [rows[last]]
        if held:
            yield settle(pd.concat(held))

    return merge


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def remove_repeated_substrings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """(id, n_bytes, spans, kept) for each row: its removed byte spans and the remaining bytes.

    A byte goes if it is covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another; all copies go, judged on the input. Texts are UTF-8
    bytes, a null text is empty, and repeated rows are copies of each other. Other columns
    are ignored.
    """
    docs = id_and_text(df, id_col, text_col).withColumn("version", F.xxhash64("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            number, at, gram = anchors(texts, length)
            rows = [batch.column(c).take(pa.array(number)) for c in ("id", "version")]
            yield pa.RecordBatch.from_arrays([*rows, pa.array(at), pa.array(gram)], ["id", "version", "at", "gram"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["id"], batch["text"], batch["found"]):
                data, spans = text.encode("utf-8", "surrogatepass"), []
                if found is not None and len(found):
                    spans = merged_spans(np.array([(s["start"], s["end"]) for s in found])).tolist()
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "spans", "kept"])

    marked = stored(docs.mapInArrow(mark, f"id {id_type}, version long, at long, gram long"), "anchors")
    often = stored(marked.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "grams")
    places = marked.join(often, "gram").groupBy("id", "version").agg(F.collect_list("at").alias("places"))
    candidates = docs.alias("d").join(places.alias("p"), _same_document("d", "p")).select("d.*", "p.places")
    runs = candidates.mapInArrow(
        _suffix_runs(length),
        f"id {id_type}, version long, gram long, run long, number int, shared int, rest binary, left int, start long, end long",
    )
    dealt = runs.repartition("gram").sortWithinPartitions("gram", "run", "number")
    spans = dealt.mapInPandas(_merge_suffixes(length), f"id {id_type}, version long, start long, end long")
    spans = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    joined = docs.alias("d").join(spans.alias("s"), _same_document("d", "s"), "left").select("d.id", "d.text", "s.found")
    return joined.mapInPandas(cut, f"id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is covered by strings of 200 bytes that occur elsewhere, and what remains."""
    cut = remove_repeated_substrings(read_table(spark, tables_dir, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
