"""Specifications of the six layer tables.

One :class:`TableSpec` per table drives the writer, the reader and the catalog
DDL, so the three can never disagree about names, types or file options. The
partition column always holds the ingestion date as ``YYYY-MM-DD`` text and
exists only in the folder names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw CSV dialect: comma, double quote, quotes doubled inside a field, header
# line, text kept with its outer spaces, timestamps with microseconds. Null is
# written as a code point that Unicode reserves for internal use, so that no text,
# not even an empty one or \N, reads back as null.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\ufdd0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# Reading must also accept quoted line breaks inside a field.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}
# Files are capped so that multi-line reads (one task per file) stay parallel. They can't be
# split anyway, so compressing them costs no parallelism and saves most of their size.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "maxRecordsPerFile": "1000000", "compression": "gzip"}

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}
JSON_READ_OPTIONS = {"mode": "PERMISSIVE"}

PARQUET_WRITE_OPTIONS = {"compression": "snappy"}


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


S = T.StringType()


@dataclass(frozen=True)
class TableSpec:
    """Name, layout and schema of one layer table.

    ``schema`` lists the data columns in file order; ``partition_col`` is added
    as a string column by readers and by the catalog.
    """

    name: str
    folder: str
    fmt: str
    schema: T.StructType
    partition_col: str
    read_options: dict = field(default_factory=dict)
    write_options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(self.partition_col, S, True)])

    def location(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.folder}"

    def partition_location(self, root: str, value: str) -> str:
        return f"{self.location(root)}/{self.partition_col}={value}"


CUSTOMERS_RAW = TableSpec(
    name="clientes_raw",
    folder="raw/clientes",
    fmt="csv",
    schema=_schema(("cliente_id", S), ("nome_cliente", S), ("uf", S)),
    partition_col="ingest_date",
    read_options=CSV_READ_OPTIONS,
    write_options=CSV_WRITE_OPTIONS,
)

PRODUCTS_RAW = TableSpec(
    name="produtos_raw",
    folder="raw/produtos",
    fmt="csv",
    schema=_schema(
        ("product_id", S), ("nome_produto", S), ("categoria", S), ("preco", T.DoubleType())
    ),
    partition_col="ingest_date",
    read_options=CSV_READ_OPTIONS,
    write_options=CSV_WRITE_OPTIONS,
)

ORDERS_RAW = TableSpec(
    name="pedidos_raw",
    folder="raw/pedidos",
    fmt="csv",
    schema=_schema(
        ("pedido_id", S),
        ("cliente_id", S),
        ("product_id", S),
        ("quantidade", S),
        ("data_pedido", S),
        ("recebido_em", T.TimestampNTZType()),
    ),
    partition_col="ingest_date",
    read_options=CSV_READ_OPTIONS,
    write_options=CSV_WRITE_OPTIONS,
)

QUARANTINE = TableSpec(
    name="pedidos_rejeitados",
    folder="quarantine/pedidos_rejeitados",
    fmt="json",
    schema=_schema(
        ("pedido_id", S),
        ("cliente_id", S),
        ("product_id", S),
        ("quantidade", S),
        ("data_pedido", S),
        ("motivo_rejeicao", S),
    ),
    partition_col="data",
    read_options=JSON_READ_OPTIONS,
    write_options=JSON_WRITE_OPTIONS,
)

SILVER = TableSpec(
    name="fato_vendas",
    folder="processed/fato_vendas",
    fmt="parquet",
    schema=_schema(
        ("pedido_id", S),
        ("data_pedido", S),
        ("cliente_id", S),
        ("nome_cliente", S),
        ("uf", S),
        ("product_id", S),
        ("nome_produto", S),
        ("categoria", S),
        ("quantidade", T.LongType()),
        ("preco", T.DoubleType()),
        ("valor_total", T.DoubleType()),
    ),
    partition_col="data",
    write_options=PARQUET_WRITE_OPTIONS,
)

GOLD = TableSpec(
    name="vendas_uf_categoria",
    folder="gold/vendas_uf_categoria",
    fmt="parquet",
    schema=_schema(
        ("uf", S),
        ("categoria", S),
        ("quantidade_total", T.LongType()),
        ("valor_total_vendas", T.DoubleType()),
        ("qtd_pedidos", T.LongType()),
        ("ticket_medio", T.DoubleType()),
    ),
    partition_col="data",
    write_options=PARQUET_WRITE_OPTIONS,
)

RAW_TABLES = (CUSTOMERS_RAW, PRODUCTS_RAW, ORDERS_RAW)
ALL_TABLES = (CUSTOMERS_RAW, PRODUCTS_RAW, ORDERS_RAW, QUARANTINE, SILVER, GOLD)
