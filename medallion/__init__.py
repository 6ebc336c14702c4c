"""Layered batch sales analytics on Spark.

Order lines land as Raw CSV, are checked against value and foreign-key rules,
rejected lines go to a JSON quarantine with every reason they failed, valid
lines are enriched into a Silver Parquet fact and aggregated into Gold sales
metrics. Every layer is a partitioned table that Spark SQL can query, and audit
jobs reconcile the layers against each other.

Subpackages:

* ``functions`` - column expressions (quantity parsing, money rounding, dates,
  CSV line parsing).
* ``operators`` - reusable DataFrame operators (snapshot joins, rule tagging,
  sales metrics, version histories, skew-safe top-k, profiling).
* ``sources`` - table specifications, the layered lake, the catalog, file
  audits and partner CSV files.
* ``plans`` - the sales pipeline and its audits and reports.
* ``streaming`` - the same validation and metrics as Structured Streaming jobs.
* ``jobs`` - ready-to-run jobs that read the landed tables from a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
