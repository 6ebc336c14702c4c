"""Running the sales batch for one or many ingestion dates.

One run, for a set of dates:

1. land the three inputs as Raw CSV under ``raw/<table>/ingest_date=<d>/``;
2. read them back with declared schemas; stored Raw is the source from here on;
3. join order lines to the same-date snapshots once, cache that, and write both
   the Quarantine (NDJSON) and Silver (Parquet) layers from it; very many lines go
   through this in groups of whole dates;
4. read the stored Silver back and write Gold (Parquet);
5. count each layer per date and make dates with no rows empty partitions;
6. make new partitions visible in the catalog, if one is given;
7. only then check Raw = Silver + Quarantine per date, and raise
   :class:`ReconciliationError` if any date diverged. Outputs stay in place.

All dates go through one set of Spark jobs (partitioned writes that replace
only the dates being run), not one job per date, so a backfill costs about the
same number of jobs as a single day. Running dates together or one by one, in
any order, stores the same layers.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.functions.dates import require_iso_date, today_iso
from medallion.operators.snapshot import first_copy
from medallion.plans import partner, sales
from medallion.sources import catalog
from medallion.sources.lake import LARGE_WRITE_ROWS, clear_partition, read_layer, write_layer
from medallion.sources.replace import finish_replacements, read_log
from medallion.sources.tables import (
    CUSTOMERS_RAW,
    GOLD,
    ORDERS_RAW,
    PRODUCTS_RAW,
    QUARANTINE,
    SILVER,
    TableSpec,
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("total_raw", T.LongType()),
        T.StructField("total_validos", T.LongType()),
        T.StructField("total_rejeitados", T.LongType()),
        T.StructField("linhas_gold", T.LongType()),
        T.StructField("conciliacao", T.StringType()),
    ]
)
CONTROL_FOLDER = "_control/batch_runs"
# Products are sent to every executor up to this size, counting so much for a row besides its texts.
BROADCAST_BYTES = 64 * 1024 * 1024
PRODUCT_ROW_BYTES = 120


@dataclass(frozen=True)
class Inputs:
    """The three landed inputs (order lines, customer and product snapshots)."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


class ReconciliationError(RuntimeError):
    """Raised after all writes when Raw != Silver + Quarantine for some date."""

    def __init__(self, report: DataFrame, divergent: list[str]):
        super().__init__(f"reconciliation failed for ingestion dates {divergent}")
        self.report = report
        self.divergent = divergent


class StopRequested(RuntimeError):
    """Raised by a write hook to stop a run between two layer writes."""


def _label(raw: int, valid: int, rejected: int) -> str:
    return "OK" if raw == valid + rejected else "DIVERGENCIA"


def _counts_by_date(df: DataFrame, date_col: str) -> dict[str, int]:
    # One row per date: bounded by the number of dates in the run.
    return {r[0]: r[1] for r in df.groupBy(date_col).count().collect()}


def land_raw(inputs: Inputs, root: str, dates: list[str]) -> dict[str, dict[str, int]]:
    """Write the inputs of ``dates`` as Raw CSV; return rows landed per table and date.

    A date with no input rows for a table is landed as an empty partition, so
    rows of an earlier landing never survive.
    """
    spark = inputs.orders.sparkSession
    landed = {}
    for spec, df in ((CUSTOMERS_RAW, inputs.customers), (PRODUCTS_RAW, inputs.products), (ORDERS_RAW, inputs.orders)):
        part = df.where(F.col("ingest_date").isin(dates))
        # Counting reads only the date column of the input.
        counts = _counts_by_date(part.select("ingest_date"), "ingest_date")
        write_layer(part, spec, root, rows=sum(counts.values()))
        for d in dates:
            if counts.get(d, 0) == 0:
                clear_partition(spark, spec, root, d)
        landed[spec.name] = {d: counts.get(d, 0) for d in dates}
    return landed


def _groups(lines: dict[str, int]) -> list[list[str]]:
    """The dates in order, in groups that end once they have enough lines for a large write."""
    groups, size = [[]], 0
    for d, n in sorted(lines.items()):
        if size >= LARGE_WRITE_ROWS:
            groups, size = [*groups, []], 0
        groups[-1].append(d)
        size += n
    return groups


def _match(raw: Inputs, lines: int) -> DataFrame:
    """Order lines with their snapshot rows; many lines aren't moved for products that fit in memory."""
    products = raw.products
    if lines >= LARGE_WRITE_ROWS:
        text = F.coalesce(F.octet_length("nome_produto"), F.lit(0)) + F.coalesce(F.octet_length("categoria"), F.lit(0))
        size = products.agg(F.sum(text + PRODUCT_ROW_BYTES)).first()[0] or 0
        if size <= BROADCAST_BYTES:
            products = F.broadcast(products)
    # No layer but Raw has the time of arrival.
    return sales.match_snapshots(raw.orders, raw.customers, products).drop("recebido_em")


def read_raw(spark: SparkSession, root: str, dates: Iterable[str]) -> Inputs:
    dates = list(dates)
    return Inputs(
        orders=read_layer(spark, ORDERS_RAW, root, dates),
        customers=read_layer(spark, CUSTOMERS_RAW, root, dates),
        products=read_layer(spark, PRODUCTS_RAW, root, dates),
    )


def run_batch(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    dates: Iterable[str] | None = None,
    database: str | None = None,
    fail_on_divergence: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run every layer for ``dates`` (default: every date of the order lines).

    Returns one report row per date (see :data:`REPORT_SCHEMA`). ``after_write``
    is called with the layer name after each layer is written (for quarantine and Silver,
    after each group of dates); raising from it
    stops the run there, as a crash would. Partner orders that were loaded for a
    date (see :func:`load_partner_orders`) are further order lines of it.
    """
    if dates is None:
        dates = [r[0] for r in inputs.orders.select("ingest_date").distinct().collect()]
    dates = sorted({require_iso_date(d) for d in dates})
    finish_replacements(spark, root)
    partner_orders = partner.landed_orders(spark, root, dates).select(*sales.ORDER_COLUMNS)
    inputs = Inputs(inputs.orders.select(*sales.ORDER_COLUMNS).unionByName(partner_orders), inputs.customers, inputs.products)
    hook = after_write or (lambda layer: None)
    run_id = uuid.uuid4().hex
    _log_runs(spark, root, run_id, "started", [(d, None, None, None, None, None) for d in dates])

    landed = land_raw(inputs, root, dates)
    hook("raw")

    per_date = {}
    one, valid = first_copy(["_customer_copy", "_product_copy"]), F.col("motivo_rejeicao").isNull()
    for group in _groups(landed["pedidos_raw"]):
        lines = sum(landed["pedidos_raw"][d] for d in group)
        matched = _match(read_raw(spark, root, group), lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = matched.groupBy("ingest_date").agg(
                F.count_if(one).alias("raw"), F.count_if(one & ~valid).alias("rejected"), F.count_if(valid).alias("silver")
            )
            counts = {r["ingest_date"]: r for r in counts.collect()}
            write_layer(sales.quarantine_rows(matched), QUARANTINE, root, rows=sum(r["rejected"] for r in counts.values()))
            hook("quarantine")
            write_layer(sales.silver_rows(matched), SILVER, root, rows=sum(r["silver"] for r in counts.values()))
            hook("silver")
        finally:
            matched.unpersist()
        per_date |= counts

    # A layer without rows for a date must lose its earlier ones before Gold reads it.
    for d in dates:
        r = per_date.get(d)
        if not r or not r["rejected"]:
            clear_partition(spark, QUARANTINE, root, d)
        if not r or not r["silver"]:
            clear_partition(spark, SILVER, root, d)

    gold = sales.build_gold(read_layer(spark, SILVER, root, dates))
    write_layer(gold, GOLD, root)
    hook("gold")
    gold_rows = _counts_by_date(gold.select("data"), "data")

    rows = []
    for d in dates:
        r = per_date.get(d)
        n_raw, n_rej, n_silver = (r["raw"], r["rejected"], r["silver"]) if r else (0, 0, 0)
        n_gold = gold_rows.get(d, 0)
        if n_gold == 0:
            clear_partition(spark, GOLD, root, d)
        rows.append((d, n_raw, n_silver, n_rej, n_gold, _label(n_raw, n_silver, n_rej)))
    lost = [row[0] for row in rows if landed["pedidos_raw"][row[0]] != row[1]]
    if lost:
        raise RuntimeError(f"Raw order lines read back differ from those landed for {lost}")

    if database:
        catalog.register_tables(spark, root, database, written=dates)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    _log_runs(spark, root, run_id, "finished", rows)

    divergent = [row[0] for row in rows if row[5] != "OK"]
    if divergent and fail_on_divergence:
        raise ReconciliationError(report, divergent)
    return report


LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
    + list(REPORT_SCHEMA.fields)
)


def _log_runs(spark: SparkSession, root: str, run_id: str, status: str, rows: list[tuple]) -> None:
    """Append one entry per date to the run log (one small write per run)."""
    now = datetime.datetime.now(datetime.timezone.utc)
    entries = [(run_id, status, now) + tuple(r) for r in rows]
    spark.createDataFrame(entries, LOG_SCHEMA).write.mode("append").parquet(
        f"{root.rstrip('/')}/{CONTROL_FOLDER}"
    )


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of every date whose latest run finished all its writes.

    A date whose latest run started but never finished is not listed.
    """
    log = read_log(spark, f"{root.rstrip('/')}/{CONTROL_FOLDER}", LOG_SCHEMA)
    latest = log.groupBy("data").agg(F.max_by(F.struct(*LOG_SCHEMA.fieldNames()), F.col("logged_at")).alias("e"))
    return latest.where(F.col("e.status") == "finished").select(
        *[F.col(f"e.{c}").alias(c) for c in REPORT_SCHEMA.fieldNames()]
    )


def run_daily_batch(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    d: str | None = None,
    database: str | None = None,
    fail_on_divergence: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run every layer for one ingestion date (default: today)."""
    d = require_iso_date(d if d is not None else today_iso())
    return run_batch(spark, inputs, root, [d], database, fail_on_divergence, after_write)


def backfill(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    database: str | None = None,
    resume: bool = False,
    fail_on_divergence: bool = True,
    dates_per_run: int = 14,
) -> DataFrame:
    """Run every ingestion date present in the order lines, ``dates_per_run`` at a time.

    Each group of dates is marked finished as it ends, so a stopped backfill that is
    resumed repeats only its unfinished group, and only one group's rows are cached.
    A divergent date does not stop the others; the error is raised at the end.
    With ``resume``, dates whose earlier run finished are not run again.
    """
    dates = sorted(r[0] for r in inputs.orders.select("ingest_date").distinct().collect())
    todo = dates
    if resume:
        finished = {r[0] for r in finished_runs(spark, root).select("data").collect()}
        todo = [d for d in dates if d not in finished]
    for k in range(0, len(todo), dates_per_run):
        run_batch(spark, inputs, root, todo[k : k + dates_per_run], database, fail_on_divergence=False)
    if database and not todo:
        catalog.register_tables(spark, root, database)
    report = finished_runs(spark, root).where(F.col("data").isin(dates))
    bad = [r[0] for r in report.where(F.col("conciliacao") != "OK").select("data").collect()]
    if bad and fail_on_divergence:
        raise ReconciliationError(report, sorted(bad))
    return report


def load_partner_orders(
    spark: SparkSession,
    inputs: Inputs,
    lines: DataFrame,
    root: str,
    database: str | None = None,
    fail_on_divergence: bool = True,
) -> DataFrame:
    """Add partner files (path, line_no, line) to the layers; report rows of the dates that were run.

    Files in the ledger are skipped, so loading a file again changes nothing. The dates of new
    files are run again with the partner orders among their lines, as every later run of these
    dates will do. After a stop, the next call runs the dates of files that were landed but
    haven't been part of a finished run.
    """
    partner.land_new_files(spark, lines, root)
    log = read_log(spark, f"{root.rstrip('/')}/{CONTROL_FOLDER}", LOG_SCHEMA)
    started = log.where("status = 'started'").select("run_id", "data", F.col("logged_at").alias("started_at"))
    finished = started.join(log.where("status = 'finished'").select("run_id", "data"), ["run_id", "data"])
    latest = finished.groupBy(F.col("data").alias("ingest_date")).agg(F.max("started_at").alias("started_at"))
    files = partner.loaded_files(spark, root).groupBy("ingest_date").agg(F.max("logged_at").alias("loaded_at"))
    due = files.join(latest, "ingest_date", "left").where("started_at is null or started_at < loaded_at")
    # Bounded by the calendar.
    dates = [r["ingest_date"] for r in due.select("ingest_date").collect()]
    if not dates:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return run_batch(spark, inputs, root, dates, database, fail_on_divergence)


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """(camada, data, linhas): stored rows per layer and date, read from the files."""
    layers: list[tuple[str, TableSpec]] = [
        ("raw_pedidos", ORDERS_RAW),
        ("quarantine", QUARANTINE),
        ("silver", SILVER),
        ("gold", GOLD),
    ]
    frames = [
        read_layer(spark, spec, root)
        .groupBy(F.col(spec.partition_col).alias("data"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.lit(name).alias("camada"), "data", "linhas")
        for name, spec in layers
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
