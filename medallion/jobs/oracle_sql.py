"""DuckDB SQL that states independently what several jobs must return.

The statements run over the landed tables registered as views under their own
names (``pedidos_raw``, ``clientes_raw``, ``produtos_raw``, ...). Tests compare
each job's Spark result with the matching statement; they share the building
blocks below.
"""

# Order lines with the parsed quantity and every failed rule, one row per line.
TAGGED_ORDERS_SQL = r"""
WITH o AS (
    SELECT *, regexp_replace(quantidade, '^\s+|\s+$', '', 'g') AS qs FROM pedidos_raw
), p AS (
    SELECT *,
        CASE WHEN regexp_full_match(qs, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(qs AS DOUBLE) END AS qd
    FROM o
), q AS (
    SELECT *,
        CASE WHEN qd = floor(qd) AND qd BETWEEN -2147483648 AND 2147483647
             THEN CAST(qd AS INTEGER) END AS quantidade_num
    FROM p
), ck AS (
    SELECT DISTINCT ingest_date, cliente_id FROM clientes_raw WHERE cliente_id IS NOT NULL
), pk AS (
    SELECT DISTINCT ingest_date, product_id FROM produtos_raw WHERE product_id IS NOT NULL
), j AS (
    SELECT q.*, pk.product_id IS NULL AS no_product, ck.cliente_id IS NULL AS no_customer
    FROM q
    LEFT JOIN pk ON pk.ingest_date = q.ingest_date AND pk.product_id = q.product_id
    LEFT JOIN ck ON ck.ingest_date = q.ingest_date AND ck.cliente_id = q.cliente_id
)
SELECT pedido_id, cliente_id, product_id, quantidade, data_pedido, ingest_date, recebido_em,
    quantidade_num,
    NULLIF(concat_ws('; ',
        CASE WHEN quantidade_num IS NULL THEN 'quantidade invalida'
             WHEN quantidade_num <= 0 THEN 'quantidade <= 0' END,
        CASE WHEN no_product THEN 'product_id inexistente' END,
        CASE WHEN no_customer THEN 'cliente_id inexistente' END), '') AS motivo_rejeicao
FROM j
"""

# Valid lines joined to every same-date customer and product row.
SILVER_SQL = rf"""
WITH tagged AS ({TAGGED_ORDERS_SQL})
SELECT t.pedido_id, t.data_pedido, t.cliente_id, c.nome_cliente, c.uf, t.product_id,
    p.nome_produto, p.categoria, CAST(t.quantidade_num AS BIGINT) AS quantidade, p.preco,
    round_even(CAST(t.quantidade_num AS DOUBLE) * p.preco * 100, 0) / 100 AS valor_total,
    t.ingest_date AS data
FROM tagged t
JOIN clientes_raw c ON c.ingest_date = t.ingest_date AND c.cliente_id = t.cliente_id
JOIN produtos_raw p ON p.ingest_date = t.ingest_date AND p.product_id = t.product_id
WHERE t.motivo_rejeicao IS NULL
"""


def metrics_sql(keys: list[str], source: str = "silver", with_ticket: bool = True) -> str:
    """Gold-style measures grouped by ``keys`` over the ``silver`` CTE."""
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys) or "TRUE"
    ticket = (
        ",\n    CASE WHEN qtd_pedidos = 0 THEN NULL"
        " ELSE round_even(valor_total_vendas / qtd_pedidos * 100, 0) / 100 END AS ticket_medio"
        if with_ticket
        else ""
    )
    return f"""
SELECT {k}, quantidade_total, valor_total_vendas, qtd_pedidos{ticket}
FROM (
    SELECT {k}, CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
        CAST(COALESCE(SUM(CAST(valor_total AS DECIMAL(18,2))), 0) AS DOUBLE) AS valor_total_vendas,
        COUNT(DISTINCT pedido_id) AS qtd_pedidos
    FROM {source} WHERE {not_null} GROUP BY {k}
)
"""


GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL})
{metrics_sql(["data", "uf", "categoria"])}
"""
