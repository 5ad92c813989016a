"""Basket and household rollups.

Both are partially aggregated before their shuffle, so a hot household (the
shared guest card) is combined in every map task instead of landing whole in
one reducer; baskets are keyed by household *and* day, which spreads even a
very busy household over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggregates import first_by_order, sum_or_zero
from tillroll.operators.enrichment import basket_key
from tillroll.session import DEFAULT_BROADCAST_ROWS, join_dimension
from tillroll.sources.tables import TXN_ORDER, order_key

BASKET_COLUMNS = ("basket_id", "household_id", "transaction_date", "store_id", "item_count",
                  "unique_products", "total_spend", "avg_item_price", "departments_visited",
                  "category_breadth")


def _distinct(col: str):
    # Exact non-null distinct count; a set per basket is bounded by the catalog
    # and merges map-side, unlike count(DISTINCT) which expands every row.
    return F.size(F.collect_set(col)).cast("bigint")


def basket_summary(enriched: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """One row per basket (household and day, across stores).

    store_id is the first non-null store in source order; spend is the sum and
    per-line mean of sales_amount (never line_total); distinct counts ignore
    nulls.
    """
    return (enriched
            .groupBy("household_id", "transaction_date")
            .agg(first_by_order("store_id", order_key(order)).alias("store_id"),
                 F.sum("quantity").alias("item_count"),
                 _distinct("product_id").alias("unique_products"),
                 sum_or_zero("sales_amount").alias("total_spend"),
                 F.avg("sales_amount").alias("avg_item_price"),
                 _distinct("department").alias("departments_visited"),
                 _distinct("category").alias("category_breadth"))
            .withColumn("basket_id", basket_key())
            .select(*BASKET_COLUMNS))


HOUSEHOLD_COLUMNS = ("household_id", "total_trips", "total_spend", "avg_basket_size",
                     "avg_basket_spend", "favorite_store", "first_visit", "last_visit",
                     "days_active", "loyalty_tier", "household_size")


def household_activity(baskets: DataFrame) -> DataFrame:
    """Per household with a basket: trips, spend, averages, favourite store and span."""
    return (baskets.groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 sum_or_zero("total_spend").alias("total_spend"),
                 F.avg("item_count").alias("avg_basket_size"),
                 F.avg("total_spend").alias("avg_basket_spend"),
                 # Most baskets wins; ties go to the smallest store id.
                 F.mode("store_id", deterministic=True).alias("favorite_store"),
                 F.min("transaction_date").alias("first_visit"),
                 F.max("transaction_date").alias("last_visit"))
            .withColumn("days_active", F.datediff("last_visit", "first_visit")))


def household_summary(baskets: DataFrame, households: DataFrame,
                      max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """household_activity plus loyalty_tier and household_size from the roster.

    Households without baskets are absent; shoppers missing from the roster
    stay, with null attributes.
    """
    dim = households.select("household_id", "loyalty_tier", "household_size")
    df = join_dimension(household_activity(baskets), dim, "household_id", "left",
                        max_broadcast_rows)
    return df.select(*HOUSEHOLD_COLUMNS)
