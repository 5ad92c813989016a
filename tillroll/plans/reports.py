"""Report queries over one data folder, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (affinity, approx, checks, cleaning, households, models,
                                sales)
from tillroll.plans.tables import Tables
from tillroll.session import new_work_path, stored
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import extract
from tillroll.sources.contracts import (HOUSEHOLDS_CONTRACT, PRODUCTS_CONTRACT,
                                        TRANSACTIONS_CONTRACT, QualityPolicy)


# Data checks -----------------------------------------------------------------

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks as rows for the three raw datasets; failures are rows, not errors."""
    t = Tables(spark, data_dir)
    policy = QualityPolicy()
    parts = [extract.quality_report(t.raw_transactions, TRANSACTIONS_CONTRACT, policy),
             extract.quality_report(t.raw_products, PRODUCTS_CONTRACT, policy),
             extract.quality_report(t.raw_households, HOUSEHOLDS_CONTRACT, policy)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cleaning stage of transaction lines, then baskets and households."""
    return checks.stage_counts(Tables(spark, data_dir).raw_transactions)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (null tokens nulled) that clean_transactions drops, with the reason, as
    stored in a quarantine table."""
    quarantine = Warehouse(spark, new_work_path(spark, "quarantine"))
    quarantine.replace("rejected_lines",
                       cleaning.rejected_lines(Tables(spark, data_dir).raw_transactions))
    return quarantine.read("rejected_lines")


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, lines with a null department, true orphan lines and orphan products."""
    t = Tables(spark, data_dir)
    return checks.unmatched_products(t.transactions_clean, t.dim_products)


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, items and trips at line, basket and household level, and whether they agree."""
    t = Tables(spark, data_dir)
    return checks.spend_reconciliation(t.transactions_clean, t.baskets, t.household_summary)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one enriched line (ids equal only after trimming)."""
    return checks.duplicate_transaction_ids(Tables(spark, data_dir).transactions_clean)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed product ids delivered more than once, with how their rows disagree."""
    t = Tables(spark, data_dir)
    return checks.catalog_conflicts(t.raw_products, t.dim_products)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households delivered more than once, with how their rows disagree and the kept line."""
    return checks.roster_conflicts(Tables(spark, data_dir).raw_households)


def orphan_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping households missing from the cleaned roster, with lines, baskets and spend."""
    t = Tables(spark, data_dir)
    return checks.orphan_households(t.transactions_clean, t.clean_households)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose file landed more than two days after the purchase day (UTC)."""
    return checks.late_lines(Tables(spark, data_dir).clean_transactions)


def price_deviation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose paid unit price (before discount) strays from the catalog price."""
    return checks.price_deviation_lines(Tables(spark, data_dir).transactions_clean)


# Sales -----------------------------------------------------------------------

def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: lines, units, sales, trips and distinct households."""
    return sales.store_daily_sales(Tables(spark, data_dir).transactions_clean)


def department_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales, units, lines, shoppers and share of the week's sales per department."""
    return sales.department_weekly_sales(Tables(spark, data_dir).transactions_clean)


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and lines per department and category, with subtotals and a grand total."""
    return sales.category_rollup(Tables(spark, data_dir).transactions_clean)


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's sales and share within its category, ranked without gaps."""
    return sales.brand_share(Tables(spark, data_dir).transactions_clean)


def top_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling products of each department by sales (ties by product id)."""
    return sales.top_products_by_department(Tables(spark, data_dir).transactions_clean)


def top_households_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The households spending most at each store (ties by household id)."""
    return sales.top_households_by_store(Tables(spark, data_dir).transactions_clean)


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: incremental sales and lift of promoted lines over the unpromoted baseline."""
    return sales.promo_lift(Tables(spark, data_dir).transactions_clean, threshold=0.0)


def promo_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and week: share of lines and sales carrying a promotion (discount > 0)."""
    return sales.promo_share_by_department(Tables(spark, data_dir).transactions_clean)


def product_weekly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and sales per product, ranked by units within department and week."""
    return sales.product_weekly_velocity(Tables(spark, data_dir).transactions_clean)


def returns_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly returned units and refunds per store, from lines before negatives are floored."""
    raw = Tables(spark, data_dir).raw_transactions
    return sales.returns_by_store(cleaning.clean_transactions(raw, floor_negatives=False, in_place=True))


def loyalty_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers, trips and spend per loyalty tier; no tier (or no roster row) is the null group."""
    return sales.loyalty_tier_summary(Tables(spark, data_dir).household_summary)


def zip_code_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping households and spend per five-digit ZIP code (null: no ZIP or no roster row)."""
    t = Tables(spark, data_dir)
    return sales.zip_code_spend(t.household_summary, t.clean_households)


# Households ------------------------------------------------------------------

def household_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, trips, items and items per trip per household and Monday-start week."""
    return households.household_weekly(Tables(spark, data_dir).transactions_clean)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and lines per household, week and category, with the category's share of the week."""
    return households.category_mix(Tables(spark, data_dir).transactions_clean)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household's spend share in a category over the category's share of all spend."""
    return households.category_affinity(Tables(spark, data_dir).transactions_clean)


def weekend_weekday_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: spend and trips on weekend and weekday baskets, and the weekend share."""
    return households.weekend_weekday_split(Tables(spark, data_dir).baskets)


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per item_count, their share, and the cumulative share up to that size."""
    return households.basket_size_histogram(Tables(spark, data_dir).baskets)


def rolling_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: households and baskets in the trailing seven days, and trips that day."""
    return households.rolling_active_households(Tables(spark, data_dir).baskets)


def household_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores 1-5 (5 best)."""
    # Stored once: the latest basket is also the latest of all last visits.
    summary = stored(Tables(spark, data_dir).household_summary.select(
        "household_id", "last_visit", "total_trips", "total_spend"), "summary")
    return households.household_rfm(summary, households.latest_date(summary, "last_visit"))


def household_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-trip-week cohort active in each later week, zero weeks included."""
    return households.household_cohort_retention(Tables(spark, data_dir).baskets)


def new_households_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: active households, first-time households, returning households and baskets."""
    return households.new_households_weekly(Tables(spark, data_dir).baskets)


def household_interpurchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive trips for households with two or more trips."""
    return households.household_interpurchase_gap(Tables(spark, data_dir).baskets)


def lapsed_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose last trip is more than 28 days before the end of the data."""
    # Stored once: the latest basket is also the latest of all last visits.
    summary = stored(Tables(spark, data_dir).household_summary.select(
        "household_id", "last_visit", "total_trips", "total_spend", "loyalty_tier"), "summary")
    return households.lapsed_households(summary, households.latest_date(summary, "last_visit"))


def household_store_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores used per household and the share of its trips at its favourite store."""
    t = Tables(spark, data_dir)
    return households.household_store_loyalty(t.transactions_clean, t.baskets)


def household_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week spend change between each household's consecutive active weeks."""
    weekly = households.household_weekly(Tables(spark, data_dir).transactions_clean)
    return households.household_weekly_change(weekly)


def household_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trip number and cumulative spend over each household's baskets by date."""
    return households.household_cumulative_spend(Tables(spark, data_dir).baskets)


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shopping households buying each product, and buyers on two or more days."""
    return households.product_penetration(Tables(spark, data_dir).transactions_clean)


# Market baskets and co-shopping ----------------------------------------------

def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought on the same receipt: support, confidence both ways and lift."""
    return affinity.product_pairs(Tables(spark, data_dir).transactions_clean, min_receipts=10)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets on at least 0.1% of receipts, of any size."""
    return affinity.frequent_itemsets(Tables(spark, data_dir).transactions_clean, 0.001)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules X ⇒ y from frequent itemsets with confidence of at least 0.2."""
    return affinity.association_rules(Tables(spark, data_dir).transactions_clean, 0.001, 0.2)


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the most similar products by shared buying households."""
    return affinity.product_similarity(Tables(spark, data_dir).transactions_clean)


def store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households shared by each pair of stores, with both store sizes and Jaccard index."""
    return affinity.store_overlap(Tables(spark, data_dir).transactions_clean)


# Approximate and sampled -----------------------------------------------------

def approx_distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct shopping households per store and week."""
    return approx.approx_distinct_households(Tables(spark, data_dir).transactions_clean)


def approx_basket_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket spend per store."""
    return approx.approx_basket_spend_quantiles(Tables(spark, data_dir).baskets)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products on the most lines, with their line counts."""
    return approx.approx_top_products(Tables(spark, data_dir).transactions_clean)


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of clean lines, sampled at one rate in every store, reproducible for a seed."""
    return approx.stratified_line_sample(Tables(spark, data_dir).transactions_clean, 0.01, 42)


# Models ----------------------------------------------------------------------

def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five behaviour segments of shopping households by k-means on trips, spend and size."""
    return models.household_segments(Tables(spark, data_dir).household_summary, k=5)


def household_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week spend forecast per household from its weekly history."""
    weekly = stored(households.household_weekly(Tables(spark, data_dir).transactions_clean)
                    .select("household_id", "week_start", "spend"), "household-weeks")
    last_week = households.latest_date(weekly, "week_start")
    return models.spend_forecast(weekly, last_week)


def store_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly basket counts, shoppers, spend and basket size per store."""
    return sales.store_weekly_kpis(Tables(spark, data_dir).baskets)


def department_basket_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's baskets that hold each department."""
    return sales.department_basket_penetration(Tables(spark, data_dir).transactions_clean)
