"""Money arithmetic with the rounding the sales layers promise.

Amounts are stored as doubles. A line total is rounded to cents with
``round2``: multiply by 100 in IEEE double arithmetic, round half to even,
divide by 100 (so 2.675 gives 2.68 and 1.015 gives 1.01). Sums of amounts are
taken as exact cent decimals, which makes them independent of the order in
which Spark adds partial sums, and therefore of the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-value cent decimal; wide enough for any int quantity times a price.
CENT_TYPE = "decimal(28,2)"


def round2(x: Column) -> Column:
    """Round a double to cents, half to even, on the value scaled by 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def cents(x: Column) -> Column:
    """A two-place amount as an exact decimal."""
    return x.cast(CENT_TYPE)


def sum_cents(x: Column, zero_when_empty: bool = True) -> Column:
    """Exact cent sum of an amount column, returned as double.

    Nulls are ignored. With ``zero_when_empty`` a group whose amounts are all
    null sums to 0 instead of null.
    """
    total = F.sum(cents(x))
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0).cast(CENT_TYPE))
    return total.cast("double")


def ticket(revenue: Column, orders: Column) -> Column:
    """Average order value: revenue over distinct orders, rounded to cents.

    Null when there are no orders, never an error.
    """
    return round2(F.try_divide(revenue, orders.cast("double")))
