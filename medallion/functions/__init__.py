"""Column expressions built from ``pyspark.sql.functions`` only.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation and never calls back into Python per row.
"""

from medallion.functions.dates import is_iso_date, iso_date
from medallion.functions.money import cents, round2, sum_cents, ticket
from medallion.functions.quantity import parse_quantity, strip_outer_space

__all__ = [
    "cents",
    "is_iso_date",
    "iso_date",
    "parse_quantity",
    "round2",
    "strip_outer_space",
    "sum_cents",
    "ticket",
]
