"""Forecasting the units of each product for the coming days, to plan purchases.

Demand follows the week. Each weekday gets a factor from the units of all products, as a single
product sells too few to show one, and each product a level: its units over the sum of the factors
of the days observed. Recent days weigh more. Only sums per day and product are kept of the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.dates import iso_date

HALF_LIFE_DAYS = 28


def forecast_units(silver: DataFrame, until: str, days: int = 7) -> DataFrame:
    """(data, product_id, quantidade_prevista): expected units on each of the ``days`` after ``until``.

    Learns from Silver rows up to ``until`` alone. A weekday not seen so far counts as an average
    one. Without such rows the result is empty.
    """
    last = F.lit(until).cast("date")
    known = silver.withColumn("day", iso_date(F.col("data"))).where(F.col("day") <= last)
    sold = known.groupBy("day", "product_id").agg(F.sum("quantidade").alias("units"))
    sold = sold.withColumn("weight", F.pow(F.lit(0.5), F.date_diff(last, "day") / HALF_LIFE_DAYS))
    # One row per day, then per weekday.
    totals = sold.groupBy("day", "weight").agg(F.sum("units").alias("units"))
    weekdays = totals.groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("units")).alias("units")
    )
    mean = weekdays.agg((F.sum("units") / F.sum("weight")).alias("mean"), F.sum("weight").alias("observed"))
    # Weighted factors of the observed days add up to their weights, so a level is units over weights.
    factors = weekdays.crossJoin(mean).select("weekday", (F.col("units") / F.col("weight") / F.col("mean")).alias("factor"))
    levels = sold.groupBy("product_id").agg(F.sum(F.col("weight") * F.col("units")).alias("units"))
    levels = levels.crossJoin(mean).select("product_id", (F.col("units") / F.col("observed")).alias("level"))
    coming = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("day")
    coming = levels.select("product_id", "level", coming).withColumn("weekday", F.weekday("day"))
    expected = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return coming.join(factors, "weekday", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("data"), "product_id", expected.alias("quantidade_prevista")
    )
