"""ISO calendar dates held as text."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """The date named by ``YYYY-MM-DD`` text, or null for any other text.

    Spark's cast refuses days that don't exist, so ``2026-02-30`` is null too. It is
    faster than parsing by a pattern, and the other texts that it takes don't reach it.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_iso_date(text: Column) -> Column:
    """True when the text is exactly ``YYYY-MM-DD`` and names a real day."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))


def min_iso_date(text: Column) -> Column:
    """Earliest of a column of ``YYYY-MM-DD`` texts, as text.

    Aggregating the parsed date (a fixed-width value) lets Spark use a hash
    aggregate; the minimum of the raw strings would force a sort of every row.
    """
    return F.date_format(F.min(iso_date(text)), "yyyy-MM-dd")


def max_iso_date(text: Column) -> Column:
    """Latest of a column of ``YYYY-MM-DD`` texts, as text (see :func:`min_iso_date`)."""
    return F.date_format(F.max(iso_date(text)), "yyyy-MM-dd")


def require_iso_date(value: str) -> str:
    """Check a batch date on the driver before it is used in any path."""
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"ingestion date must be YYYY-MM-DD, got {value!r}")
    try:
        _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"ingestion date {value!r} is not a calendar day") from exc
    return value


def today_iso() -> str:
    """Today's date, resolved once per run."""
    return _dt.date.today().isoformat()
