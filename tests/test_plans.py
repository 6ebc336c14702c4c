"""Plan shape: no Python in the hot path, and partition filters reach the scan."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from medallion.jobs import inputs, lake
from medallion.plans import lookup
from medallion.sources.lake import write_layer
from medallion.sources.tables import SILVER
from medallion.sources.workspace import fresh_root
from tests.conftest import data_dir

SILVER_TYPES = [(f.name, f.dataType) for f in SILVER.full_schema]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_prunes_partitions(spark):
    df = lake.list_raw_orders(spark, data_dir("sf0.001"), "2026-03-09")
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", _plan(df))
    assert any(re.search(r"ingest_date#\d+ = 2026-03-09", f) for f in filters), filters


def test_a_customer_search_reads_few_row_groups(spark):
    """Most folders are never listed, and of the files that are, most row groups are skipped."""
    root = fresh_root(spark, "indexed")
    rows = spark.range(200_000).select(
        F.concat(F.lit("P"), "id").alias("pedido_id"), F.concat(F.lit("C"), F.col("id") % 5000).alias("cliente_id"),
        F.lit("2026-09-25").alias("data"),
    )
    write_layer(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in SILVER_TYPES]), SILVER, root)
    path = lookup.build_index(spark, root, row_group_bytes=4096)
    found = lookup.find_customer_lines(spark, path, ["C77", "C77", "unknown", None])
    assert found.count() == 40 and {r.cliente_id for r in found.collect()} == {"C77"}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() <= 2
    assert "In(cliente_id, [C77,unknown])" in _plan(found)
    assert scan.metrics().apply("numOutputRows").value() < 2000
