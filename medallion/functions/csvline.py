"""Parsing one CSV text line into fields with built-in regular expressions.

Partner files arrive as text lines. A line is split on commas; a field that
starts with a double quote is quoted, ends at a quote that is not doubled, and
must be followed by a comma or the end of the line, with ``""`` inside standing
for one quote. Any other field is taken literally. An empty field, quoted or
not, is null. A line that does not split into exactly the expected number of
fields (including one with an unclosed quote) is malformed.

The whole line is matched against one anchored pattern, so the split is done
by the JVM regex engine inside generated code, without Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (quotes doubled inside), or unquoted not starting with a
# quote, or empty. Possessive repeats keep the match of a very long field flat.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
BOM = "﻿"


def line_pattern(n_fields: int) -> str:
    """Anchored pattern capturing exactly ``n_fields`` fields."""
    field = f"({FIELD_PATTERN})"
    return "^" + ",".join([field] * n_fields) + r"\z"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a leading byte-order mark on line 1 and one trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line: Column, n_fields: int) -> tuple[Column, list[Column]]:
    """(matches, fields): whether the line has exactly ``n_fields`` fields, and each field.

    Fields are null when the line does not match.
    """
    pattern = line_pattern(n_fields)
    ok = line.rlike(pattern)
    fields = []
    for i in range(1, n_fields + 1):
        raw = F.regexp_extract(line, pattern, i)
        fields.append(F.when(ok, unquote(raw)))
    return ok, fields


def unquote(raw: Column) -> Column:
    """Field text without its quoting; empty (quoted or not) becomes null."""
    inner = F.when(
        raw.startswith('"'),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)
    return F.nullif(inner, F.lit(""))
