"""A small batch with hand-worked results: ten good order lines and one line for each of
the seven combinations of the quantity, product and customer rules. All of it is made up
for the tests."""

from __future__ import annotations

import datetime as dt

from medallion.plans.batch import Inputs

DATE = "2026-09-25"

CUSTOMERS = [
    ("C001", "Padaria Aurora", "BA"),
    ("C002", "Cantina do Porto", "CE"),
    ("C003", "Emporio Jacaranda", "BA"),
    ("C004", "Quiosque da Praca", "GO"),
    ("C005", "Hotel Igarape", "PA"),
    ("C006", "Mercado Pequi", "GO"),
]
PRODUCTS = [
    ("PR001", "Cafe em graos 1 kg", "Mercearia", 42.5),
    ("PR002", "Filtro de papel", "Mercearia", 6.75),
    ("PR003", "Caneca esmaltada", "Utensilios", 18.9),
    ("PR004", "Jarra termica", "Utensilios", 96.4),
    ("PR005", "Acucar mascavo", "Mercearia", 11.25),
]
ORDERS = [
    ("P001", "C001", "PR001", "3", "2026-09-23"),
    ("P002", "C001", "PR003", "2", "2026-09-23"),
    ("P003", "C002", "PR002", "10", "2026-09-23"),
    ("P004", "C002", "PR004", "1", "2026-09-24"),
    ("P005", "C003", "PR005", "4", "2026-09-24"),
    ("P006", "C004", "PR001", "1", "2026-09-24"),
    ("P007", "C005", "PR004", "2", "2026-09-24"),
    ("P008", "C005", "PR003", "5", "2026-09-25"),
    ("P009", "C006", "PR002", "8", "2026-09-25"),
    ("P010", "C003", "PR004", "1", "2026-09-25"),
    ("P011", "C004", "PR005", "0", "2026-09-25"),
    ("P012", "C006", "PR777", "6", "2026-09-25"),
    ("P013", "C777", "PR002", "7", "2026-09-25"),
    ("P014", "C002", "PR777", "-3", "2026-09-25"),
    ("P015", "C777", "PR001", "0", "2026-09-25"),
    ("P016", "C777", "PR777", "2", "2026-09-25"),
    ("P017", "C777", "PR777", "-9", "2026-09-25"),
]
REASONS = {
    "P011": "quantidade <= 0",
    "P012": "product_id inexistente",
    "P013": "cliente_id inexistente",
    "P014": "quantidade <= 0; product_id inexistente",
    "P015": "quantidade <= 0; cliente_id inexistente",
    "P016": "product_id inexistente; cliente_id inexistente",
    "P017": "quantidade <= 0; product_id inexistente; cliente_id inexistente",
}
GOLD_BY_REVENUE = [
    ("PA", "Utensilios", 7, 287.3, 2, 143.65),
    ("BA", "Mercearia", 7, 172.5, 2, 86.25),
    ("BA", "Utensilios", 3, 134.2, 2, 67.1),
    ("GO", "Mercearia", 9, 96.5, 2, 48.25),
    ("CE", "Utensilios", 1, 96.4, 1, 96.4),
    ("CE", "Mercearia", 10, 67.5, 1, 67.5),
]

ORDER_DDL = (
    "pedido_id string, cliente_id string, product_id string, quantidade string, "
    "data_pedido string, ingest_date string, recebido_em timestamp_ntz"
)
CUSTOMER_DDL = "cliente_id string, nome_cliente string, uf string, ingest_date string"
PRODUCT_DDL = "product_id string, nome_produto string, categoria string, preco double, ingest_date string"


def orders_rows(rows=ORDERS, date=DATE):
    t0 = dt.datetime.fromisoformat(date)
    return [(*r, date, t0 + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]


def inputs(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, date=DATE) -> Inputs:
    return Inputs(
        orders=spark.createDataFrame(orders_rows(orders, date), ORDER_DDL),
        customers=spark.createDataFrame([(*c, date) for c in customers], CUSTOMER_DDL),
        products=spark.createDataFrame([(*p, date) for p in products], PRODUCT_DDL),
    )
