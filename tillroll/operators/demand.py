"""Demand forecasts per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

HISTORY_WEEKS = 8


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def product_demand_forecast(clean: DataFrame, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Units per product for the seven days after the data end, and the same forecast for the last seven days.

    A forecast is the median of the product's latest ``history_weeks`` spans of seven days, from its first
    sale on; single good or bad weeks do not move it.  ``test_forecast`` sees nothing of the last seven
    days, so comparing it with ``last_units`` shows how far to trust ``forecast``.  A product without
    earlier lines has a test forecast of 0.
    """
    shared_dir(clean.sparkSession)
    daily = clean.groupBy("product_id", "transaction_date").agg(F.sum("quantity").alias("quantity")).checkpoint()
    last = daily.agg(F.max("transaction_date")).first()[0]
    ago = F.floor(F.datediff(F.lit(last), F.col("transaction_date")) / 7)
    spans = [F.sum(F.when(ago == n, F.col("quantity")).otherwise(0)) for n in range(history_weeks + 1)]
    products = daily.groupBy("product_id").agg(F.array(*spans).alias("units"), F.max(ago).cast("int").alias("first"))
    latest = F.slice("units", F.lit(1), F.least(F.col("first") + 1, F.lit(history_weeks)))
    earlier = F.slice("units", F.lit(2), F.least(F.col("first"), F.lit(history_weeks)))
    return products.select(
        "product_id", F.col("units")[0].alias("last_units"), F.col("units")[1].alias("previous_units"),
        F.coalesce(_median(earlier), F.lit(0.0)).alias("test_forecast"), _median(latest).alias("forecast"))
