"""Partner order files: parsing them, and loading them into the sales layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.jobs import inputs
from medallion.jobs.oracle_sql import TAGGED_ORDERS_SQL
from medallion.plans.partner import FIELDS, HEADER, land_partner_lines, parse_lines, summarize_files
from medallion.plans.quality import tag_orders
from medallion.plans.sales import ORDER_COLUMNS
from medallion.sources.workspace import fresh_root


def ingest_partner_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every partner file line, landing records and malformed lines."""
    lines = inputs.read_table(spark, tables_dir, "pedidos_csv_linhas")
    return land_partner_lines(lines, fresh_root(spark, "partner"))


# Partner line parsing stated in DuckDB: the same field pattern, anchored.
_FIELD = r'("(?:[^"]|"")*"|[^",][^,]*|)'
_LINE = "^" + ",".join([_FIELD] * 5) + "$"


def _unquote_sql(i: int) -> str:
    raw = f"regexp_extract(t, '{_LINE}', {i})"
    return (
        f"NULLIF(CASE WHEN starts_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, '')"
    )


_CLASSIFIED_SQL = f"""
WITH c AS (
    SELECT path, line_no, line,
        regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END,
                       chr(13) || '$', '') AS t
    FROM pedidos_csv_linhas
), k AS (
    SELECT *, regexp_extract(path, 'ingest_date=([^/]+)', 1) AS ingest_date,
        CASE WHEN t = '' THEN 'vazia' WHEN t = '{HEADER}' THEN 'cabecalho'
             WHEN regexp_full_match(t, '{_LINE}') THEN 'registro' ELSE 'malformada' END AS kind
    FROM c
)
"""

INGEST_PARTNER_CSV_SQL = (
    _CLASSIFIED_SQL
    + "SELECT path, line_no, ingest_date, "
    + ", ".join(
        f"CASE WHEN kind = 'registro' THEN {_unquote_sql(i)} END AS {name}" for i, name in enumerate(FIELDS, 1)
    )
    + ", CASE WHEN kind = 'malformada' THEN 'malformada' END AS erro FROM k WHERE kind IN ('registro', 'malformada')"
)


def partner_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_files(inputs.read_table(spark, tables_dir, "pedidos_csv_linhas"))


PARTNER_FILE_SUMMARY_SQL = (
    _CLASSIFIED_SQL
    + """
SELECT path, ingest_date, COUNT(*) AS linhas,
    COUNT(*) FILTER (WHERE kind = 'cabecalho') AS cabecalhos,
    COUNT(*) FILTER (WHERE kind = 'vazia') AS vazias,
    COUNT(*) FILTER (WHERE kind = 'registro') AS registros,
    COUNT(*) FILTER (WHERE kind = 'malformada') AS malformadas
FROM k GROUP BY path, ingest_date
"""
)


def partner_orders_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner records and landed order lines side by side, with the rules that each fails."""
    b = inputs.batch_inputs(spark, tables_dir)
    records = parse_lines(inputs.read_table(spark, tables_dir, "pedidos_csv_linhas")).where(F.col("erro").isNull())
    records = records.withColumns({"origem": F.lit("parceiro"), "recebido_em": F.lit(None).cast("timestamp_ntz")})
    landed = b.orders.withColumns(
        {"origem": F.lit("pedidos"), "path": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
    )
    place = ["origem", "path", "line_no"]
    lines = records.select(*place, *ORDER_COLUMNS).unionByName(landed.select(*place, *ORDER_COLUMNS))
    return tag_orders(lines, b.customers, b.products, keep=place).select(
        *place, "ingest_date", *FIELDS, "quantidade_num", "motivo_rejeicao"
    )


_VALIDATED_COLUMNS = f"ingest_date, {', '.join(FIELDS)}, quantidade_num, motivo_rejeicao"

# The place of a partner record travels through the rules in the column of the arrival time.
PARTNER_ORDERS_VALIDATED_SQL = f"""
WITH registros AS (
    SELECT {', '.join(FIELDS)}, ingest_date, {{'path': path, 'line_no': line_no}} AS recebido_em
    FROM ({INGEST_PARTNER_CSV_SQL}) WHERE erro IS NULL
)
SELECT 'parceiro' AS origem, recebido_em.path AS path, recebido_em.line_no AS line_no, {_VALIDATED_COLUMNS}
FROM ({TAGGED_ORDERS_SQL.replace("pedidos_raw", "registros")})
UNION ALL SELECT 'pedidos', NULL, NULL, {_VALIDATED_COLUMNS} FROM ({TAGGED_ORDERS_SQL})
"""
