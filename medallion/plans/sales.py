"""The sales pipeline: validate, quarantine, Silver and Gold.

Order lines are checked against three rules, in this order:

1. quantity: unusable text gives ``quantidade invalida``; a whole number that is
   zero or negative gives ``quantidade <= 0``;
2. product: a null product id, or one absent from the same date's product
   snapshot, gives ``product_id inexistente``;
3. customer: the same against the customer snapshot gives
   ``cliente_id inexistente``.

A line meets only the snapshot rows of its own ingestion date; matching is
exact text. The reasons of all failed rules are joined with ``'; '``.

Everything below is a pure ``DataFrame -> DataFrame`` function; the batch that
writes the layers lives in :mod:`medallion.plans.batch`.

Plan shape: one left join per snapshot serves both the foreign-key check and
the enrichment (see :mod:`medallion.operators.snapshot`), so the order lines
are shuffled twice in total, once per dimension key, instead of four times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.money import round2
from medallion.functions.quantity import parse_quantity
from medallion.operators.metrics import sales_metrics
from medallion.operators.rules import Rule, reasons
from medallion.operators.snapshot import first_copy, join_snapshot

# Rejection reasons, in the order they are listed on a rejected line.
REASON_INVALID_QUANTITY = "quantidade invalida"
REASON_NONPOSITIVE_QUANTITY = "quantidade <= 0"
REASON_UNKNOWN_PRODUCT = "product_id inexistente"
REASON_UNKNOWN_CUSTOMER = "cliente_id inexistente"

ORDER_COLUMNS = [
    "pedido_id",
    "cliente_id",
    "product_id",
    "quantidade",
    "data_pedido",
    "ingest_date",
    "recebido_em",
]
CUSTOMER_COLUMNS = ["ingest_date", "cliente_id", "nome_cliente", "uf"]
PRODUCT_COLUMNS = ["ingest_date", "product_id", "nome_produto", "categoria", "preco"]

TAGGED_COLUMNS = ORDER_COLUMNS + ["quantidade_num", "motivo_rejeicao"]
QUARANTINE_COLUMNS = [
    "pedido_id",
    "cliente_id",
    "product_id",
    "quantidade",
    "data_pedido",
    "motivo_rejeicao",
    "data",
]
SILVER_COLUMNS = [
    "pedido_id",
    "data_pedido",
    "cliente_id",
    "nome_cliente",
    "uf",
    "product_id",
    "nome_produto",
    "categoria",
    "quantidade",
    "preco",
    "valor_total",
    "data",
]
GOLD_COLUMNS = [
    "data",
    "uf",
    "categoria",
    "quantidade_total",
    "valor_total_vendas",
    "qtd_pedidos",
    "ticket_medio",
]

_CUSTOMER_COPY = "_customer_copy"
_PRODUCT_COPY = "_product_copy"


def with_quantity(orders: DataFrame) -> DataFrame:
    """Add ``quantidade_num``, the parsed whole quantity or null."""
    return orders.withColumn("quantidade_num", parse_quantity(F.col("quantidade")))


def match_snapshots(
    orders: DataFrame, customers: DataFrame, products: DataFrame, keep: list[str] | tuple = ()
) -> DataFrame:
    """Order lines joined to the same-date customer and product snapshot rows.

    The result holds, per order line, one row per pair of matching customer and
    product rows (or one row with nulls where a key matched nothing), plus
    ``quantidade_num`` and ``motivo_rejeicao``. It is the common input of
    :func:`tagged_orders` and :func:`silver_rows`; cache it when both are needed.
    ``keep`` names further columns of the order lines to carry along.
    """
    # Parsed before the joins, so that each use of the number doesn't parse the text again.
    joined = join_snapshot(
        with_quantity(orders.select(*ORDER_COLUMNS, *keep)),
        customers.select(*CUSTOMER_COLUMNS),
        ["ingest_date", "cliente_id"],
        _CUSTOMER_COPY,
    )
    joined = join_snapshot(
        joined,
        products.select(*PRODUCT_COLUMNS),
        ["ingest_date", "product_id"],
        _PRODUCT_COPY,
    )
    q = F.col("quantidade_num")
    return joined.withColumn(
        "motivo_rejeicao",
        reasons(
            Rule(REASON_INVALID_QUANTITY, q.isNull()),
            Rule(REASON_NONPOSITIVE_QUANTITY, q <= 0),
            Rule(REASON_UNKNOWN_PRODUCT, F.col(_PRODUCT_COPY).isNull()),
            Rule(REASON_UNKNOWN_CUSTOMER, F.col(_CUSTOMER_COPY).isNull()),
        ),
    )


def tagged_orders(matched: DataFrame) -> DataFrame:
    """Exactly one row per order line with its parsed quantity and reasons."""
    return matched.where(first_copy([_CUSTOMER_COPY, _PRODUCT_COPY])).select(*TAGGED_COLUMNS)


def validate_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Tag every order line with all the rules it fails (null when valid)."""
    return tagged_orders(match_snapshots(orders, customers, products))


def quarantine_rows(matched: DataFrame) -> DataFrame:
    """Rejected lines as stored in the quarantine, landed text kept."""
    return (
        matched.where(first_copy([_CUSTOMER_COPY, _PRODUCT_COPY]))
        .where(F.col("motivo_rejeicao").isNotNull())
        .select(*QUARANTINE_COLUMNS[:-1], F.col("ingest_date").alias("data"))
    )


def silver_rows(matched: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Valid lines enriched with every same-date customer and product copy.

    Repeated snapshot keys multiply rows on purpose: this is what the
    reconciliation of Raw against Silver plus quarantine is there to detect.
    ``keep`` names extra order columns to carry after the Silver columns.
    """
    qty = F.col("quantidade_num").cast("bigint")
    return matched.where(F.col("motivo_rejeicao").isNull()).select(
        "pedido_id",
        "data_pedido",
        "cliente_id",
        "nome_cliente",
        "uf",
        "product_id",
        "nome_produto",
        "categoria",
        qty.alias("quantidade"),
        "preco",
        round2(qty.cast("double") * F.col("preco")).alias("valor_total"),
        F.col("ingest_date").alias("data"),
        *keep,
    )


def build_silver(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    return silver_rows(match_snapshots(orders, customers, products))


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold: sales metrics per ingestion date, state and category."""
    return sales_metrics(silver, ["data", "uf", "categoria"]).select(*GOLD_COLUMNS)
