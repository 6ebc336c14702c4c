"""Lines and dates that arrive in an unexpected order or form."""

from __future__ import annotations

from pyspark.sql import functions as F

from medallion.functions.csvline import split_fields
from medallion.functions.quantity import parse_quantity
from medallion.operators.history import latest_landing
from tests import sample


def test_latest_landing_keeps_keys_without_an_iso_date(spark):
    rows = spark.createDataFrame([("a", "2026-03-01"), ("a", "2026-03-02"), ("b", "02/03/2026")], "k string, d string")
    kept = latest_landing(rows.limit(0), rows, ["k"], "d")
    assert sorted(map(tuple, kept.collect())) == [("a", "2026-03-02"), ("b", "02/03/2026")]


def test_wholeness_follows_from_the_digits(spark):
    texts = {"1.0000000000000000001": None, "1e-400": None, "0e-400": 0, "100e-2": 1, "1.50e1": 15, "1.5": None, "-20e-1": -2}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_quantity(F.col("t")).alias("q"))
    assert {r.t: r.q for r in df.collect()} == texts


def test_very_long_quoted_field(spark):
    long = "x" * 200_000
    df = spark.createDataFrame([(f'a,"{long}""",b',)], "line string")
    ok, fields = split_fields(F.col("line"), 3)
    assert tuple(df.select(ok, *fields).first()) == (True, "a", long + '"', "b")
