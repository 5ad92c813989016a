"""Household summaries as they were known after each landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import first_by_order, sum_or_zero
from tillroll.functions.dates import utc_date
from tillroll.sources.tables import TXN_ORDER, order_key


def summaries_by_landing_day(clean: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Trips, spend, favourite store and span of each household, for every UTC day on which lines of it landed.

    ``order`` starts with the time of landing, so a trip keeps the store of its first line whatever lands
    later, and a store's trips only grow.  The favourite so far is therefore the running best of all counts
    ever reached, and no household's trips are gathered in one place.
    """
    landed = (clean.groupBy("household_id", "transaction_date", utc_date(F.col("received_at")).alias("landing_day"))
              .agg(sum_or_zero("sales_amount").alias("spend"), first_by_order("store_id", order_key(order)).alias("store_id")))
    trip = Window.partitionBy("household_id", "transaction_date").orderBy("landing_day")
    before = trip.rowsBetween(Window.unboundedPreceding, -1)
    news = landed.select(
        "household_id", "transaction_date", "landing_day", "spend", (F.row_number().over(trip) == 1).alias("new_trip"),
        F.when(F.count("store_id").over(before) == 0, F.col("store_id")).alias("new_store"))
    # One row per household, landing day and store first reached on it; null for trips without news of their store.
    stores = (news.groupBy("household_id", "landing_day", "new_store")
              .agg(F.count_if("new_trip").alias("trips"), F.sum("spend").alias("spend"), F.count("new_store").alias("store_trips"),
                   F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")))
    reached = F.sum("store_trips").over(Window.partitionBy("household_id", "new_store").orderBy("landing_day"))
    days = (stores.withColumn("place", F.when(F.col("new_store").isNotNull(), F.struct(-reached, "new_store")))
            .groupBy("household_id", "landing_day")
            .agg(F.sum("trips").alias("trips"), F.sum("spend").alias("spend"), F.min("place").alias("place"),
                 F.min("first").alias("first"), F.max("last").alias("last")))
    so_far = Window.partitionBy("household_id").orderBy("landing_day")
    return days.select(
        "household_id", "landing_day", F.sum("trips").over(so_far).alias("total_trips"),
        F.sum("spend").over(so_far).alias("total_spend"), F.min("place").over(so_far)["new_store"].alias("favorite_store"),
        F.min("first").over(so_far).alias("first_visit"), F.max("last").over(so_far).alias("last_visit"))
