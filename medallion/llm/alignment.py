"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the bytes of a text; where a token of each ends, the tokens so far line up.
These places divide a text into the smallest groups of tokens that cover the same bytes, and
the two tokens that end there are linked. A vocabulary can then be matched to the other one by
how often its tokens are linked over a whole corpus.

The token ends of many texts are merged at once. Binary searches along the diagonals of the
merge grid cut the merge into pieces of equal work, however long the single texts are. All
pieces then run in step, one comparison each at a time, as numpy operations over the pieces.
Each piece emits the shared ends it meets; put together in order, they close the groups that
cross from one piece into the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.bpe import Codec
from medallion.llm.tables import id_and_text, read_table, stored, with_mapped

PIECE_STEPS = 256
ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": "binary"}


def merge_pieces(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Where two growing sequences hold the same number: positions in ``a`` and in ``b``."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    end = np.iinfo(np.int64).max
    a, b = np.append(a, end - 1), np.append(b, end)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[middle] <= b[np.where(open_, diagonal - 1 - middle, 0)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    shared = np.full((2, steps, len(diagonal)), -1)
    for step in range(steps):
        x, y = a[i], b[j]
        met = x == y
        shared[0, step, met], shared[1, step, met] = i[met], j[met]
        i, j = i + (x <= y), j + (x > y)
        np.minimum(i, len(a) - 1, out=i)
        np.minimum(j, len(b) - 1, out=j)
    i, j = shared.transpose(0, 2, 1).reshape(2, -1)
    # The last piece has fewer steps than the others, and what it does beyond them finds nothing.
    return i[i >= 0], j[i >= 0]


class Aligner:
    """A byte-level tokenizer of the ``tokenizers`` library beside a SentencePiece model."""

    def __init__(self, a_definition: str, b_model: str) -> None:
        codec = Codec(a_definition)
        codec.tokenizer.encode_special_tokens = True
        self.a, self.a_fast, self.a_bytes = codec.tokenizer, codec.short, codec.bytes_of
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_model)
        self.b_bytes = [self._piece_bytes(k) for k in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64) for x in (self.a_bytes, self.b_bytes))
        longest = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{k}{mark}" for k in range(longest) for mark in ",|;"]

    def _piece_bytes(self, k: int) -> bytes:
        if self.b.is_control(k) or self.b.is_unknown(k) or self.b.is_unused(k):
            return b""
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def _encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text by both tokenizers; none where either loses or changes bytes."""
        none = np.empty(0, np.int64)
        for text in texts:
            if not text:
                yield none, none
                continue
            spaced = " " + text
            a = self.a_fast.encode_ordinary(spaced) if self.a_fast else self.a.encode(spaced, add_special_tokens=False).ids
            b, data = self.b.encode(text, num_threads=1), spaced.encode("utf-8", "surrogatepass")
            same = all(b"".join(map(part.__getitem__, ids)) == data for ids, part in ((a, self.a_bytes), (b, self.b_bytes)))
            yield (np.array(a), np.array(b)) if same else (none, none)

    def align(self, texts: list[str | None]) -> tuple[list, ...]:
        """A list for each column of :data:`ALIGNED`."""
        ids = list(self._encode([t or "" for t in texts]))
        a, b = np.concatenate([x for x, _ in ids]), np.concatenate([y for _, y in ids])
        # The texts stand one behind the other, so their ends keep growing from text to text.
        i, j = merge_pieces(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        links = np.stack([a[i], b[j]], axis=1).astype("<u4")
        a_ends, b_ends = (np.cumsum([len(x) for x in side]) for side in zip(*ids))
        groups = np.searchsorted(i, a_ends)
        starts = np.concatenate(([0], groups[:-1]))
        written = self._written(a, b, i, j)
        lasts = a_ends + b_ends
        texts = ["".join(map(self.written.__getitem__, written[x:y].tolist()))[:-1] for x, y in zip([0, *lasts], lasts)]
        packed = [links[x:y].tobytes() for x, y in zip(starts, groups)]
        return [len(x) for x, _ in ids], [len(y) for _, y in ids], (groups - starts).tolist(), texts, packed

    def _written(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """What to write for each token, the A tokens of each group before its B tokens."""
        out = np.empty(len(a) + len(b), np.int64)
        a_before, b_before = np.concatenate(([0], i + 1)), np.concatenate(([0], j + 1))
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[i], b_marks[j] = 1, 2
        out[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = a * 3 + a_marks
        out[np.arange(len(b)) + np.repeat(a_before[1:], np.diff(b_before))] = b * 3 + b_marks
        return out


@cache
def _aligner(a_name: str, b_name: str) -> Aligner:
    with open(SparkFiles.get(a_name), encoding="utf-8") as f:
        return Aligner(f.read(), SparkFiles.get(b_name))


def align(df: DataFrame, text_col: str, a_path: str, b_path: str) -> DataFrame:
    """``df`` without its text, with the alignment of the tokens of a space and that text.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``, and ``links`` holds the two ids that end each group as little-endian
    unsigned 32-bit integers. A text has no tokens if it is null or empty, or if the tokens of
    either side don't give its bytes back. Strings of special tokens are plain text. ``a_path`` is
    a file of the ``tokenizers`` library (byte-level BPE), ``b_path`` a SentencePiece model that
    puts a space before a text. Columns named like these are replaced.
    """
    for path in (a_path, b_path):
        df.sparkSession.sparkContext.addFile(path)
    names = os.path.basename(a_path), os.path.basename(b_path)
    return with_mapped(df, text_col, ALIGNED, lambda texts: _aligner(*names).align(texts), drop=True)


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, n): how often two ids are linked in all texts; ``pair`` is ``b * 2**32 + a``.

    Of two linked tokens the shorter one ends the longer one. So there are at most as many
    different pairs as both vocabularies have bytes, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i8")
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(pairs, return_counts=True))), ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often each link of the text occurs in all of ``aligned``, and
    ``n_best`` counts those links than which no other one of the same B id occurs more often.
    """
    # Bounded by the vocabularies, see count_links.
    counts = count_links(aligned).orderBy("pair").toArrow()
    pairs, n = (counts.column(c).to_numpy() for c in ("pair", "n"))
    first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(n))) == n if len(n) else n
    table = aligned.sparkSession.sparkContext.broadcast((pairs, n, best.astype(np.int64)))

    def look_up(links: list[bytes]) -> tuple[list[int], list[int]]:
        pairs, n, best = table.value
        ends = np.cumsum([0, *(len(x) // 8 for x in links)])
        at = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<i8"))
        sums = (np.concatenate(([0], np.cumsum(x[at])))[ends] for x in (best, n))
        return tuple(np.diff(x).tolist() for x in sums)

    return with_mapped(aligned, "links", {"n_best": "long", "count_sum": "long"}, look_up, drop=True)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Every document's token, group and link counts under two public tokenizers, and a digest of its groups."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    aligned = align(docs, "text", f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups", digest), "aligned", compression="zstd")
    return with_link_counts(aligned).select(
        F.col("id").alias("doc_id"),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
