"""Data-quality rules as column expressions.

A rule is a reason text and a boolean column that is true when a row fails it.
:func:`reasons` joins the reasons of every failed rule, in rule order, with
``'; '``; a row that fails nothing gets null. Splitting on that column puts
every row on exactly one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A data-quality rule: ``fails`` is true when a row breaks it."""

    reason: str
    fails: Column


def reasons(*rules: Rule) -> Column:
    """All failed rules' reasons joined with ``'; '``, or null when none failed.

    A rule whose condition is null counts as passed, so conditions should be
    written to be true or false on every row.
    """
    parts = [F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.reason)) for r in rules]
    return F.nullif(F.concat_ws(SEPARATOR, *parts), F.lit(""))


def has_reason(reason_col: Column, reason: str) -> Column:
    """True when a joined reasons column contains ``reason`` as one element."""
    return F.coalesce(F.array_contains(F.split(reason_col, SEPARATOR, -1), reason), F.lit(False))
