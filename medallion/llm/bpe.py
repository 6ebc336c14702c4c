"""Byte-level BPE encoding and decoding of whole texts, with joins of separately encoded halves.

A short text is encoded piece by piece: a space before a visible character always begins a
new piece, and ids of pieces seen before are remembered. A text that is longer than
``LEAF`` characters is cut in halves, over and over, the leaves are encoded together in
parallel, and the halves are joined again from the bottom up. At each join a window around
it is encoded anew and grown until its first ids agree with those of the left half and its
last ids with those of the right half, so the result is that of the whole text.

Ids are stored packed, as little-endian unsigned 32-bit integers, the layout in which
training jobs read them.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, cached_property

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medallion.llm.tables import id_and_text, read_table, with_mapped

LEAF = 16_384
AGREE = 8
REMEMBERED = 100_000
PIECE = re.compile(r" (?=[^\s\x1c-\x1f])")
# How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one tokenizer file of the ``tokenizers`` library (byte-level BPE)."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        chars = _byte_of_char()
        self.bytes_of = [b""] * self.tokenizer.get_vocab_size()
        for token, k in self.tokenizer.get_vocab().items():
            known = all(c in chars for c in token)
            self.bytes_of[k] = bytes(map(chars.__getitem__, token)) if known else token.encode()
        self.sizes = np.fromiter(map(len, self.bytes_of), np.int64)
        self.known = _Remembered(self)
        self.definition = definition

    @cached_property
    def short(self) -> tiktoken.Encoding | None:
        """A faster encoder for short pieces, if ids follow the order of the merges; else none."""
        definition = json.loads(self.definition)
        vocab, split = definition["model"]["vocab"], definition.get("pre_tokenizer") or {}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"])
        merged = [vocab["".join(m)] for m in pairs]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if not plain or definition.get("normalizer") or any(a >= b for a, b in zip(merged, merged[1:])):
            return None
        special = {vocab.get(t) for t in self.special}
        ranks = {self.bytes_of[k]: k for k in vocab.values() if k not in special}
        return tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, straight from the library; texts are encoded in parallel."""
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = []
        for text in texts:
            if len(text) > LEAF:
                out.append(self.halved(text).astype("<u4").tobytes())
                continue
            first, *rest = PIECE.split(text)
            out.append(b"".join((self.piece(first), *map(self.known.__getitem__, rest))))
        return out

    def piece(self, piece: str) -> bytes:
        if self.short and not any(s in piece for s in self.special):
            return np.array(self.short.encode_ordinary(piece), "<u4").tobytes()
        return self.plain([piece])[0].tobytes()

    def halved(self, text: str) -> np.ndarray:
        """Ids of a long text, by joining halves."""
        count = 1 << max(0, (len(text) - 1).bit_length() - LEAF.bit_length() + 1)
        cuts = [len(text) * k // count for k in range(count + 1)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        ids = self.plain(parts)
        while len(parts) > 1:
            ids = [self.join(parts[k], ids[k], parts[k + 1], ids[k + 1]) for k in range(0, len(parts), 2)]
            parts = [parts[k] + parts[k + 1] for k in range(0, len(parts), 2)]
        return ids[0]

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of ``left + right`` from the ids of both."""
        a, b = left.encode("utf-8", "surrogatepass"), right.encode("utf-8", "surrogatepass")
        a_ends, b_ends = np.cumsum(self.sizes[left_ids]), np.cumsum(self.sizes[right_ids])
        reach = 4 * AGREE + max(map(len, self.special), default=0)
        while True:
            i = _char_start(a, np.concatenate(([0], a_ends)), len(left_ids) - reach, -1)
            j = _char_start(b, np.concatenate(([0], b_ends)), reach, 1)
            a_cut, b_cut = (a_ends[i - 1] if i else 0), (b_ends[j - 1] if j else 0)
            window = self.plain([(a[a_cut:] + b[:b_cut]).decode("utf-8", "surrogatepass")])[0]
            same_left = i == 0 or np.array_equal(window[:AGREE], left_ids[i : i + AGREE])
            same_right = j == len(right_ids) or np.array_equal(window[-AGREE:], right_ids[j - AGREE : j])
            if same_left and same_right:
                return np.concatenate((left_ids[:i], window, right_ids[j:]))
            reach *= 2

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Remembered(dict):
    """Ids of pieces that follow a space, encoded when first met."""

    def __init__(self, codec: Codec) -> None:
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.codec.piece(" " + piece)
        return ids


def _char_start(data: bytes, starts: np.ndarray, k: int, step: int) -> int:
    """The token boundary at or beyond ``k`` that doesn't cut a character."""
    k = min(max(k, 0), len(starts) - 1)
    while 0 < k < len(starts) - 1 and data[starts[k]] & 0xC0 == 0x80:
        k += step
    return k


@cache
def _codec(file_name: str) -> Codec:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return Codec(f.read())


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to every executor once; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(df: DataFrame, text_col: str, ids_col: str, tokenizer_path: str) -> DataFrame:
    """``df`` with packed ids of its text, the library's own without added special tokens. Null counts as empty."""
    name = _shared_file(df.sparkSession, tokenizer_path)
    return with_mapped(df, text_col, {ids_col: "binary"}, lambda texts: [_codec(name).encode([t or "" for t in texts])])


def decode(df: DataFrame, ids_col: str, text_col: str, tokenizer_path: str) -> DataFrame:
    """``df`` with the text of its packed ids, special tokens included. Null counts as no ids."""
    name = _shared_file(df.sparkSession, tokenizer_path)
    return with_mapped(df, ids_col, {text_col: "string"}, lambda ids: [[_codec(name).decode(i or b"") for i in ids]])


def encode_and_decode(df: DataFrame, text_col: str, ids_col: str, decoded_col: str, tokenizer_path: str) -> DataFrame:
    """``df`` with packed ids of its text and the text decoded from them, made in one step.

    One Python worker a core is enough for this, which halves what an executor needs. The
    decoded text may take the place of the text.
    """
    name = _shared_file(df.sparkSession, tokenizer_path)

    def both(texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        codec = _codec(name)
        ids = codec.encode([t or "" for t in texts])
        return ids, list(map(codec.decode, ids))

    return with_mapped(df, text_col, {ids_col: "binary", decoded_col: "string"}, both)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    path = tokenizer_path or default_tokenizer()
    docs = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    docs = encode_and_decode(docs, "text", "ids", "text", path)
    return docs.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
