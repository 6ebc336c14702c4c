"""History jobs over the daily snapshots and landings.

The two version histories and the current order-lines table are maintained the
way a daily job would: the stored table is loaded in bulk from the snapshots
already landed, then each new snapshot is merged into it, and merging the same
snapshot again changes nothing. Every stored version goes to a new folder under
the session's checkpoint folder, which also cuts the lineage between merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.jobs import inputs
from medallion.jobs.oracle_sql import GOLD_SQL
from medallion.operators.history import latest_landing, merge_snapshot, snapshot_index, version_runs
from medallion.plans import incremental, sales
from medallion.sources.lake import read_layer
from medallion.sources.tables import GOLD
from medallion.sources.workspace import fresh_root


def _dates(df: DataFrame, col: str) -> list[str]:
    # One row per load date: small and bounded by the calendar.
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _store(spark: SparkSession, df: DataFrame, root: str, version: int) -> DataFrame:
    path = f"{root}/v{version}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def maintain_history(spark: SparkSession, snapshots: DataFrame, key_col: str, version_cols: list[str], label: str) -> DataFrame:
    """Bulk-load all but the last snapshot, merge the last one, then merge it again."""
    dates = _dates(snapshots, "ingest_date")
    root = fresh_root(spark, label)
    if len(dates) <= 1:
        return _store(spark, version_runs(snapshots, key_col, version_cols, "ingest_date"), root, 1)
    *earlier, last = dates
    history = _store(
        spark,
        version_runs(snapshots.where(F.col("ingest_date").isin(earlier)), key_col, version_cols, "ingest_date"),
        root,
        1,
    )
    newest = snapshots.where(F.col("ingest_date") == last)
    history = _store(spark, merge_snapshot(history, newest, key_col, version_cols, last, earlier[-1]), root, 2)
    # Merging a snapshot that is already in the history leaves it as it is.
    return merge_snapshot(history, newest, key_col, version_cols, last, last)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unbroken run of an unchanged customer record."""
    cols = ["cliente_id", "nome_cliente", "uf"]
    return maintain_history(spark, inputs.customers(spark, tables_dir), "cliente_id", cols, "customer_history").select(
        *cols, "valido_de", "valido_ate", "atual"
    )


def _runs_sql(table: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    part = ", ".join(cols)
    return f"""
WITH d AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i
           FROM (SELECT DISTINCT ingest_date FROM {table})),
v AS (SELECT DISTINCT {c}, t.ingest_date, d.i FROM {table} t JOIN d USING (ingest_date)
      WHERE {cols[0]} IS NOT NULL),
g AS (SELECT *, i - row_number() OVER (PARTITION BY {part} ORDER BY i) AS grp FROM v)
SELECT {c}, MIN(ingest_date) AS valido_de, MAX(ingest_date) AS valido_ate,
    MAX(i) = (SELECT MAX(i) FROM d) AS atual
FROM g GROUP BY {c}, grp
"""


CUSTOMER_HISTORY_SQL = _runs_sql("clientes_raw", ["cliente_id", "nome_cliente", "uf"])


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unbroken run of an unchanged product price."""
    cols = ["product_id", "preco"]
    return maintain_history(spark, inputs.products(spark, tables_dir), "product_id", cols, "price_history").select(
        *cols, "valido_de", "valido_ate", "atual"
    )


PRODUCT_PRICE_HISTORY_SQL = _runs_sql("produtos_raw", ["product_id", "preco"])


def customer_uf_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose single state value changed between adjacent snapshots."""
    snapshots = inputs.customers(spark, tables_dir)
    idx = snapshot_index(snapshots, "ingest_date")
    customers = snapshots.where(F.col("cliente_id").isNotNull())
    per_date = (
        customers.groupBy("cliente_id", "ingest_date")
        .agg(F.count_distinct(F.struct("uf")).alias("_n"), F.min("uf").alias("uf"))
        .join(F.broadcast(idx), "ingest_date")
    )
    prev = per_date.select(
        "cliente_id",
        (F.col("_i") + 1).alias("_i"),
        F.col("ingest_date").alias("anterior"),
        F.col("uf").alias("uf_anterior"),
        F.col("_n").alias("_n_prev"),
    )
    return (
        per_date.join(prev, ["cliente_id", "_i"])
        .where((F.col("_n") == 1) & (F.col("_n_prev") == 1) & ~F.col("uf").eqNullSafe(F.col("uf_anterior")))
        .select("cliente_id", "anterior", F.col("ingest_date").alias("data"), "uf_anterior", F.col("uf").alias("uf_nova"))
    )


CUSTOMER_UF_MOVES_SQL = """
WITH d AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i
           FROM (SELECT DISTINCT ingest_date FROM clientes_raw)),
p AS (SELECT cliente_id, ingest_date, COUNT(DISTINCT coalesce(uf, chr(0) || 'null')) AS n, MIN(uf) AS uf
      FROM clientes_raw WHERE cliente_id IS NOT NULL GROUP BY ALL),
q AS (SELECT p.*, d.i FROM p JOIN d USING (ingest_date))
SELECT b.cliente_id, a.ingest_date AS anterior, b.ingest_date AS data, a.uf AS uf_anterior, b.uf AS uf_nova
FROM q a JOIN q b ON a.cliente_id = b.cliente_id AND b.i = a.i + 1
WHERE a.n = 1 AND b.n = 1 AND a.uf IS DISTINCT FROM b.uf
"""


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys absent from one snapshot but present in the snapshots before and after it."""

    def gaps(df: DataFrame, tabela: str, key: str) -> DataFrame:
        present = df.where(F.col(key).isNotNull()).select(key, "ingest_date").distinct()
        idx = snapshot_index(df, "ingest_date")
        with_i = present.join(F.broadcast(idx), "ingest_date")
        # Each key holds at most one row per snapshot date, so its window is bounded.
        nxt = F.lead("_i").over(Window.partitionBy(key).orderBy("_i"))
        holes = with_i.withColumn("_next", nxt).where(F.col("_next") == F.col("_i") + 2)
        return holes.select(key, (F.col("_i") + 1).alias("_i")).join(F.broadcast(idx), "_i").select(
            F.lit(tabela).alias("tabela"), F.col(key).alias("chave"), F.col("ingest_date").alias("data")
        )

    return gaps(inputs.customers(spark, tables_dir), "clientes", "cliente_id").unionByName(
        gaps(inputs.products(spark, tables_dir), "produtos", "product_id")
    )


def _gaps_sql(table: str, key: str, label: str) -> str:
    return f"""
SELECT '{label}' AS tabela, k.{key} AS chave, d.ingest_date AS data
FROM (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL) k
CROSS JOIN (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i
            FROM (SELECT DISTINCT ingest_date FROM {table})) d
WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = k.{key} AND t.ingest_date = d.ingest_date)
  AND EXISTS (SELECT 1 FROM {table} t JOIN (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i
              FROM (SELECT DISTINCT ingest_date FROM {table})) e USING (ingest_date)
              WHERE t.{key} = k.{key} AND e.i = d.i - 1)
  AND EXISTS (SELECT 1 FROM {table} t JOIN (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i
              FROM (SELECT DISTINCT ingest_date FROM {table})) e USING (ingest_date)
              WHERE t.{key} = k.{key} AND e.i = d.i + 1)
"""


SNAPSHOT_GAPS_SQL = (
    _gaps_sql("clientes_raw", "cliente_id", "clientes")
    + "UNION ALL"
    + _gaps_sql("produtos_raw", "product_id", "produtos")
)


def order_lines_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines: per (order, product) key, only the latest landing's rows.

    Loads all but the last ingestion date in one merge, then merges the last date.
    """
    orders = inputs.orders(spark, tables_dir)
    keys = ["pedido_id", "product_id"]
    dates = _dates(orders, "ingest_date")
    root = fresh_root(spark, "order_lines_latest")
    current = _store(spark, latest_landing(orders.limit(0), orders.where(F.col("ingest_date").isin(dates[:-1])), keys, "ingest_date"), root, 1)
    newest = orders.where(F.col("ingest_date") == dates[-1])
    return _store(spark, latest_landing(current, newest, keys, "ingest_date"), root, 2)


ORDER_LINES_LATEST_SQL = """
SELECT o.* FROM pedidos_raw o
JOIN (SELECT pedido_id, product_id, MAX(ingest_date) AS m FROM pedidos_raw GROUP BY ALL) l
  ON o.pedido_id IS NOT DISTINCT FROM l.pedido_id AND o.product_id IS NOT DISTINCT FROM l.product_id
 AND o.ingest_date = l.m
"""


def gold_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed dates into Gold one at a time; a line sent again replaces its earlier landings."""
    root, b = fresh_root(spark, "gold_incremental"), inputs.batch_inputs(spark, tables_dir)
    for d in _dates(b.orders, "ingest_date"):
        incremental.merge_date(spark, b, root, d)
    return read_layer(spark, GOLD, root).select(*sales.GOLD_COLUMNS)


GOLD_INCREMENTAL_SQL = f"""
WITH atuais AS ({ORDER_LINES_LATEST_SQL})
{GOLD_SQL.replace("WITH silver", ", silver", 1).replace("pedidos_raw", "atuais")}
"""
