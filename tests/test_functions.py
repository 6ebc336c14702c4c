"""Column expressions: quantity parsing, cent rounding and ISO dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medallion.functions.dates import is_iso_date, iso_date, max_iso_date, require_iso_date
from medallion.functions.money import round2, sum_cents, ticket
from medallion.functions.quantity import parse_quantity

QUANTITIES = [
    ("5", 5),
    (" 4 ", 4),
    ("\t7\n", 7),
    ("+3", 3),
    ("07", 7),
    ("2.0", 2),
    ("1e2", 100),
    ("0", 0),
    ("-2", -2),
    (" -1 ", -1),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("4294967296", None),
    ("0.5", None),
    ("1.9", None),
    ("1,5", None),
    ("abc", None),
    ("dois", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("1e-30", None),
    ("1.0000000000000001", None),
    ("NaN", None),
    ("Infinity", None),
    ("5.", None),
    (".5", None),
]


def test_parse_quantity(spark):
    df = spark.createDataFrame([(t,) for t, _ in QUANTITIES], "q string")
    got = [r[0] for r in df.select(parse_quantity(F.col("q"))).collect()]
    assert got == [v for _, v in QUANTITIES]


def test_round2_half_to_even_on_scaled_double(spark):
    values = [0.125, 1.015, 2.675, 8.345, 10.075]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 2.68, 8.35, 10.07]


def test_cent_sums_are_exact_and_zero_when_empty(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None)], "k string, v double")
    got = dict(df.groupBy("k").agg(sum_cents(F.col("v")).alias("s")).collect())
    assert got == {"a": 0.3, "b": 0.0}


def test_ticket_is_null_without_orders(spark):
    df = spark.createDataFrame([(40.0, 1), (10.0, 0), (12500.0, 3)], "v double, n long")
    got = [r[0] for r in df.select(ticket(F.col("v"), F.col("n"))).collect()]
    assert got == [40.0, None, 4166.67]


def test_iso_dates(spark):
    texts = ["2026-03-09", "2026-02-30", "2026/03/09", "09-03-2026", "", None, "2026-3-9", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(is_iso_date(F.col("d"))).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_iso_dates_are_cast_and_not_parsed_by_a_pattern(spark):
    """A cast gives the same days in less time, which counts when every line has one."""
    df = spark.createDataFrame([("2026-03-09",), ("2026-03-10\n",), (" 2026-03-11",), ("2026-03",)], "d string")
    dates = df.select(iso_date(F.col("d")))
    assert [str(r[0]) for r in dates.collect()] == ["2026-03-09", "None", "None", "None"]
    latest = df.agg(max_iso_date(F.col("d")))
    assert latest.first()[0] == "2026-03-09"
    for frame in (dates, latest):
        assert "gettimestamp" not in frame._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("bad", ["2026-13-01", "2026-02-30", "26-03-09", "2026/03/09", "", "x"])
def test_batch_dates_are_checked_before_use(bad):
    with pytest.raises(ValueError):
        require_iso_date(bad)


def test_batch_date_accepted():
    assert require_iso_date("2026-03-09") == "2026-03-09"
