"""Partner order files: parse CSV text lines into typed order rows.

Each partner file is comma-separated with one header line. Lines are never
joined: a line is a record, the header (repeated or not), a blank line, or a
malformed line, which is kept and flagged rather than dropped. Parsed records
land as Raw partner orders (CSV) and malformed lines go to a JSON quarantine
with their file, line number and text, both partitioned by ingestion date. A
ledger of landed files makes sure that each is loaded once.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.functions.csvline import clean_line, split_fields
from medallion.functions.dates import is_iso_date
from medallion.sources.lake import read_layer, write_layer
from medallion.sources.replace import read_log
from medallion.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, JSON_READ_OPTIONS, JSON_WRITE_OPTIONS, TableSpec

HEADER = "pedido_id,cliente_id,product_id,quantidade,data_pedido"
FIELDS = HEADER.split(",")
MALFORMED = "malformada"
DATE_IN_PATH = r"ingest_date=([^/]+)"
LEDGER_FOLDER = "_control/partner_files"
LEDGER_SCHEMA = "carga string, path string, ingest_date string, registros long, malformadas long, logged_at timestamp"

PARSED_COLUMNS = ["path", "line_no", "ingest_date", *FIELDS, "erro"]

S = T.StringType()
PARTNER_ORDERS = TableSpec(
    name="pedidos_parceiros_raw",
    folder="raw/pedidos_parceiros",
    fmt="csv",
    schema=T.StructType(
        [T.StructField(c, S) for c in FIELDS]
        + [T.StructField("path", S), T.StructField("line_no", T.LongType()), T.StructField("carga", S)]
    ),
    partition_col="ingest_date",
    read_options=CSV_READ_OPTIONS,
    write_options=CSV_WRITE_OPTIONS,
)
MALFORMED_LINES = TableSpec(
    name="linhas_malformadas",
    folder="quarantine/linhas_malformadas",
    fmt="json",
    schema=T.StructType(
        [T.StructField("path", S), T.StructField("line_no", T.LongType()), T.StructField("line", S), T.StructField("carga", S)]
    ),
    partition_col="ingest_date",
    read_options=JSON_READ_OPTIONS,
    write_options=JSON_WRITE_OPTIONS,
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its cleaned text, kind (header, blank, record, malformed) and fields."""
    text = clean_line(F.col("line"), F.col("line_no"))
    ok, fields = split_fields(F.col("_text"), len(FIELDS))
    kind = (
        F.when(F.col("_text") == "", "vazia")
        .when(F.col("_text") == HEADER, "cabecalho")
        .when(ok, "registro")
        .otherwise(MALFORMED)
    )
    return (
        lines.withColumn("_text", text)
        .withColumn("ingest_date", F.regexp_extract("path", DATE_IN_PATH, 1))
        .withColumn("_kind", kind)
        .select("path", "line_no", "ingest_date", "line", "_kind", *[f.alias(n) for f, n in zip(fields, FIELDS)])
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per record or malformed line; erro is null or 'malformada'."""
    return (
        classify_lines(lines)
        .where(F.col("_kind").isin("registro", MALFORMED))
        .withColumn("erro", F.when(F.col("_kind") == MALFORMED, F.lit(MALFORMED)))
        .select(*PARSED_COLUMNS)
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blank lines, records and malformed lines."""
    k = F.col("_kind")
    return (
        classify_lines(lines)
        .groupBy("path", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(k == "cabecalho").alias("cabecalhos"),
            F.count_if(k == "vazia").alias("vazias"),
            F.count_if(k == "registro").alias("registros"),
            F.count_if(k == MALFORMED).alias("malformadas"),
        )
    )


def land_partner_lines(lines: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Parse the lines, land records and quarantine malformed lines; return the parsed rows.

    Rows are added to those of earlier loads and carry the id of theirs.
    """
    classified = classify_lines(lines).withColumn("carga", F.lit(load_id or uuid.uuid4().hex))
    write_layer(classified.where(F.col("_kind") == "registro"), PARTNER_ORDERS, root, append=True)
    write_layer(classified.where(F.col("_kind") == MALFORMED), MALFORMED_LINES, root, append=True)
    return parse_lines(lines)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: one row per partner file that was landed as a whole, with the load that did it."""
    return read_log(spark, f"{root.rstrip('/')}/{LEDGER_FOLDER}", LEDGER_SCHEMA)


def _entered(spark: SparkSession, root: str, spec: TableSpec, dates: list[str] | None) -> DataFrame:
    """Stored rows of files in the ledger; those of a load that stopped midway aren't in it."""
    loads = loaded_files(spark, root).select("carga", "path").distinct()
    return read_layer(spark, spec, root, dates).join(loads, ["carga", "path"], "left_semi")


def landed_orders(spark: SparkSession, root: str, dates: list[str]) -> DataFrame:
    """Partner records of ``dates`` as order lines without an arrival time."""
    records = _entered(spark, root, PARTNER_ORDERS, dates)
    return records.select(*FIELDS, "ingest_date", F.lit(None).cast("timestamp_ntz").alias("recebido_em"))


def malformed_lines(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """(path, line_no, line, ingest_date): lines of loaded files that are no records."""
    return _entered(spark, root, MALFORMED_LINES, dates).select("path", "line_no", "line", "ingest_date")


def land_new_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Land the lines of every file that isn't in the ledger yet, then enter these files.

    Files whose path names no real ingestion date are left for a later call.
    """
    dated = lines.where(is_iso_date(F.regexp_extract("path", DATE_IN_PATH, 1)))
    new = dated.join(loaded_files(spark, root).select("path").distinct(), "path", "left_anti")
    if new.isEmpty():
        return
    load_id = uuid.uuid4().hex
    land_partner_lines(new, root, load_id)
    entries = summarize_files(new).select(
        F.lit(load_id).alias("carga"),
        "path",
        "ingest_date",
        "registros",
        "malformadas",
        F.lit(datetime.datetime.now(datetime.timezone.utc)).alias("logged_at"),
    )
    # One file, so that either all new files are entered or none.
    entries.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LEDGER_FOLDER}")
