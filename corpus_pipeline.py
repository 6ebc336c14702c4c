"""Turn raw documents into tokens for training.

Toxic documents go, then runs of lines that occurred earlier, then all but one document of
each group of near duplicates, then documents that hold benchmark items; what remains is
encoded. Every stage but the last returns the columns it was given. Each result is written
as Parquet in the shared checkpoint folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import bpe, decontamination, lines, simhash, toxicity
from medallion.llm.tables import read_table, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; a null text isn't toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that occurred in an earlier one; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without an id stay, and rows that share an id count as one document.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, distance=2)
    return _without(docs, groups.where("component != id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; documents without an id stay."""
    return _without(docs, decontamination.contained_items(docs, read_table(spark, tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's packed token ids, their number, and the text decoded from them."""
    path = bpe.default_tokenizer()
    encoded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), "text", "token_ids", "text", path)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    gone = stored(found.select(F.col("id").alias("doc_id")).distinct(), "dropped")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
