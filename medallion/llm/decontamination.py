"""Find test items of a benchmark inside the documents of a corpus.

An item counts as found when at least ``threshold`` of its distinct word shingles stand in
one document, however long the document is. Every item gets a MinHash sketch of its
shingles, with as many hash functions as keep the chance that a document holding the
threshold share has none of the sketched shingles below one in a billion. Very large items get
one for each doubling of their size if that is more. Items with no more shingles than
functions are sketched whole. Documents are probed with all their shingles for the sketched
ones, and the pairs found that way are verified by exact containment of the shingle texts.

Words are separated by white space, punctuation and symbols of any script, and case is ignored.
In scripts that are written without spaces each character counts as a word. An item with fewer
words than a shingle is one short shingle, found where its words stand in a row. An empty or
null text holds nothing and is never found.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.spanhash import prefix_sums, span_hashes
from medallion.llm.tables import id_and_text, read_table, stored

MISSED = 1e-9
SEPARATORS = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256))
# Thai and Lao, Burmese, Khmer, Japanese syllables, and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


@cache
def _separates(char: str) -> bool:
    """Whether a character beyond ASCII is a space, a punctuation mark or a symbol."""
    return char >= "\x80" and unicodedata.category(char)[0] in "ZPS"


def words(text: str) -> list[bytes]:
    if not text.isascii():
        for char in filter(_separates, set(text)):
            text = text.replace(char, " ")
        text = UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


def shingle_spans(found: list[bytes], size: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by spaces, and the start and end of each shingle in them."""
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    count = max(0, len(found) - size + 1)
    starts = np.concatenate((np.zeros(1, np.int64), ends + 1))[:count]
    return b" ".join(found), starts, ends[size - 1 :][:count]


def shingle_hashes(text: str, size: int) -> np.ndarray:
    joined, starts, ends = shingle_spans(words(text), size)
    return span_hashes(prefix_sums(np.frombuffer(joined, np.uint8)), starts, ends).view(np.int64)


def shingle_texts(text: str, size: int) -> set[bytes]:
    joined, starts, ends = shingle_spans(words(text), size)
    return {joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())}


def item_shingle_words(text: str, size: int) -> int:
    """Words in a shingle of an item: ``size``, or all of a shorter item."""
    return min(size, max(1, len(words(text))))


def sketch(hashes: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles that are smallest under each hash function."""
    hashes = np.unique(hashes)
    doublings = int(len(hashes)).bit_length()
    functions = max(ceil(log(MISSED) / log(1 - threshold)) if threshold < 1 else 1, doublings)
    if len(hashes) <= functions:
        return hashes
    seeds = np.arange(1, functions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (hashes.view(np.uint64)[None, :] ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(hashes[(mixed ^ (mixed >> np.uint64(32))).argmin(axis=1)])


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """(id, item_id, containment) for each document and item found in it, once per pair.

    Ids are compared as they are; rows with a null id are skipped, and of rows that share
    an id the highest containment counts. Other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([shingle_hashes(t, n) for n in sizes]) for t in texts], dtype="object")

    @F.pandas_udf("int")
    def size_of(texts: pd.Series) -> pd.Series:
        return pd.Series([item_shingle_words(t, shingle_words) for t in texts], dtype="int32")

    @F.pandas_udf("array<long>")
    def sketched(texts: pd.Series) -> pd.Series:
        found = [sketch(shingle_hashes(t, item_shingle_words(t, shingle_words)), threshold) for t in texts]
        return pd.Series(found, dtype="object")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted: dict[str, tuple[int, set[bytes]]] = {}
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["id"], batch["text"], batch["items"]):
                held = {n: shingle_texts(text, n) for n in sizes}
                for item in found:
                    if item["item_text"] not in wanted:
                        if len(wanted) >= 10_000:
                            wanted.clear()
                        size = item_shingle_words(item["item_text"], shingle_words)
                        wanted[item["item_text"]] = size, shingle_texts(item["item_text"], size)
                    size, shingles = wanted[item["item_text"]]
                    share = len(shingles & held[size]) / len(shingles)
                    if share >= threshold:
                        rows.append((doc_id, item["item_id"], share))
            yield pd.DataFrame(rows, columns=["id", "item_id", "containment"])

    docs = id_and_text(docs, id_col, text_col).where("id is not null")
    items = id_and_text(items, item_id_col, item_text_col).where("id is not null")
    items = stored(items.select(F.col("id").alias("item_id"), F.col("text").alias("item_text")).distinct(), "items")
    # Documents are cut into short shingles only where items of that length exist.
    sizes = sorted({shingle_words, *(r.n for r in items.select(size_of("item_text").alias("n")).distinct().collect())})
    sketches = stored(items.select("item_id", F.explode(sketched("item_text")).alias("shingle")), "sketches")
    probes = docs.select("id", F.explode(hashes("text")).alias("shingle"))
    pairs = stored(probes.join(sketches, "shingle").select("id", "item_id").distinct(), "pairs")
    candidates = stored(
        pairs.join(items, "item_id").groupBy("id").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")),
        "candidates",
    )
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    verified = docs.join(candidates, "id").mapInPandas(verify, f"{kinds}, containment double")
    return verified.groupBy("id", "item_id").agg(F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the share of the item's shingles."""
    found = contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
