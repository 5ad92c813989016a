"""Queries behind pricing, promotion, range and marketing decisions, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import affinity, churn, cleaning, demand, gaps, preferences, promotions, returns, sales
from tillroll.plans.tables import Tables
from tillroll.session import stored


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the household's latest earlier purchase of the product, if there is one."""
    raw = Tables(spark, data_dir).raw_transactions
    return returns.return_matches(cleaning.clean_transactions(raw, floor_negatives=False))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store sales as first reported and with re-sent corrections applied."""
    return sales.sales_restatement(Tables(spark, data_dir).raw_transactions)


def promo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's promotion periods with units sold during, just before and just after."""
    return promotions.promo_events(Tables(spark, data_dir).clean_transactions)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's weekly units respond to the price paid."""
    return promotions.price_elasticity(Tables(spark, data_dir).clean_transactions)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's units for the seven days after the data end, with the same forecast tested."""
    return demand.product_demand_forecast(Tables(spark, data_dir).clean_transactions)


def household_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products for each household that it has not bought yet."""
    t = Tables(spark, data_dir)
    # Both steps need only who bought what, so the lines are cleaned once for them.
    bought = stored(t.transactions_clean.select("household_id", "product_id").distinct(), "purchases")
    return preferences.household_recommendations(bought, affinity.product_similarity(bought), t.dim_products)


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often households stay with a brand or move to another between purchase days of a category."""
    return preferences.brand_switching(Tables(spark, data_dir).transactions_clean)


def replenishment_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households due to buy a product again by their own rhythm."""
    return preferences.replenishment_due(Tables(spark, data_dir).clean_transactions)


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days for which a store's lines are missing or far fewer than usual."""
    return gaps.missing_store_days(Tables(spark, data_dir).clean_transactions)


def shelf_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a store sold nothing of a product that it normally sells."""
    return gaps.shelf_gaps(Tables(spark, data_dir).clean_transactions)


def promo_category_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a product's promotions grow its category or take sales from the rest of it."""
    return promotions.promo_category_effect(Tables(spark, data_dir).transactions_clean)


def household_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households about to stop shopping, with the same prediction tested on the last 28 days."""
    return churn.churn_risk(Tables(spark, data_dir).clean_transactions)
