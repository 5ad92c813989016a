"""Sales reports over enriched clean lines: stores, departments, categories, brands, promotions.

Every report is a grouped aggregation that Spark combines map-side before
its shuffle.  Shares against a larger group use a window over the already
aggregated rows (a few rows per group), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import ratio, sum_or_zero
from tillroll.functions.dates import week_start
from tillroll.functions.text import null_missing_values, strip_unicode
from tillroll.operators import cleaning
from tillroll.session import DEFAULT_BROADCAST_ROWS, join_dimension
from tillroll.sources.tables import TXN_ORDER

def _week():
    return week_start(F.col("transaction_date")).alias("week_start")


def store_daily_sales(enriched: DataFrame) -> DataFrame:
    """Per store and day: lines, units, sales, trips and distinct households.

    Within one day a basket is exactly one household, so distinct trips equal
    distinct households and a single distinct aggregation serves both.
    """
    return (enriched.groupBy("store_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 sum_or_zero("sales_amount").alias("sales"),
                 F.count_distinct("household_id").alias("households"))
            .select("store_id", "transaction_date", "lines", "units", "sales",
                    F.col("households").alias("trips"), "households"))


def department_weekly_sales(enriched: DataFrame) -> DataFrame:
    """Weekly sales, units, lines, shoppers and share of the week's sales per department."""
    agg = (enriched.groupBy("department", _week())
           .agg(sum_or_zero("sales_amount").alias("sales"), F.sum("quantity").alias("units"),
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct("household_id").alias("households")))
    week_total = F.sum("sales").over(Window.partitionBy("week_start"))
    return agg.withColumn("share", ratio(F.col("sales"), week_total)).select(
        "department", "week_start", "sales", "units", "lines", "households", "share")


def category_rollup(enriched: DataFrame) -> DataFrame:
    """Sales, units and lines per department and category, with subtotals and a grand total.

    level 0 is a detail row, 1 a department subtotal and 2 the grand total, so
    a subtotal is told apart from a detail row whose category is null.
    """
    return (enriched.rollup("department", "category")
            .agg(sum_or_zero("sales_amount").alias("sales"), F.sum("quantity").alias("units"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.grouping("department") + F.grouping("category")).cast("int").alias("level"))
            .select("department", "category", "level", "sales", "units", "lines"))


def brand_share(enriched: DataFrame) -> DataFrame:
    """Each brand's sales and share within its category, ranked without gaps."""
    agg = (enriched.where(F.col("category").isNotNull())
           .groupBy("category", "brand")
           .agg(sum_or_zero("sales_amount").alias("sales"), F.sum("quantity").alias("units")))
    by_cat = Window.partitionBy("category")
    ranked = Window.partitionBy("category").orderBy(F.col("sales").desc(),
                                                    F.col("brand").asc_nulls_last())
    return agg.select("category", "brand", "sales", "units",
                      ratio(F.col("sales"), F.sum("sales").over(by_cat)).alias("share"),
                      F.row_number().over(ranked).alias("rank"))


def top_products_by_department(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """The best-selling products of each department by sales (ties by product id)."""
    agg = (enriched.where(F.col("department").isNotNull())
           .groupBy("department", "product_id")
           .agg(sum_or_zero("sales_amount").alias("sales"), F.sum("quantity").alias("units"),
                F.count_distinct("household_id").alias("households")))
    w = Window.partitionBy("department").orderBy(F.col("sales").desc(), F.col("product_id"))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("department", "rank", "product_id", "sales", "units", "households"))


def top_households_by_store(enriched: DataFrame, top_n: int = 5) -> DataFrame:
    """The households spending most at each store (ties by household id)."""
    agg = (enriched.where(F.col("store_id").isNotNull())
           .groupBy("store_id", "household_id")
           .agg(sum_or_zero("sales_amount").alias("spend"), F.count(F.lit(1)).alias("lines"),
                F.count_distinct("basket_id").alias("trips")))
    w = Window.partitionBy("store_id").orderBy(F.col("spend").desc(), F.col("household_id"))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("store_id", "rank", "household_id", "spend", "lines", "trips"))


def promo_lift(enriched: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per product: incremental sales and lift of promoted lines over the unpromoted baseline.

    A line is promoted when discount > threshold (a null discount is not).
    incremental_sales = promoted_sales − baseline_mean × promoted_lines and
    lift = promoted_mean / baseline_mean − 1, both null without a non-zero baseline.
    """
    promoted = F.coalesce(F.col("discount") > F.lit(threshold), F.lit(False))
    sales = F.col("sales_amount")
    agg = (enriched.groupBy("product_id")
           .agg(F.count_if(promoted).alias("promoted_lines"),
                F.count_if(~promoted).alias("baseline_lines"),
                sum_or_zero(F.when(promoted, sales)).alias("promoted_sales"),
                F.avg(F.when(promoted, sales)).alias("promoted_mean"),
                F.avg(F.when(~promoted, sales)).alias("baseline_mean")))
    base = F.col("baseline_mean")
    has_base = base.isNotNull() & (base != 0)
    return agg.select(
        "product_id", "promoted_lines", "baseline_lines", "promoted_sales", "promoted_mean",
        "baseline_mean",
        F.when(has_base, F.col("promoted_sales") - base * F.col("promoted_lines"))
         .alias("incremental_sales"),
        F.when(has_base, F.col("promoted_mean") / base - 1).alias("lift"))


def promo_share_by_department(enriched: DataFrame) -> DataFrame:
    """Per department and week: share of lines and sales carrying a promotion (discount > 0)."""
    promoted = F.coalesce(F.col("discount") > 0, F.lit(False))
    agg = (enriched.groupBy("department", _week())
           .agg(F.count(F.lit(1)).alias("lines"), F.count_if(promoted).alias("promoted_lines"),
                sum_or_zero("sales_amount").alias("sales"),
                sum_or_zero(F.when(promoted, F.col("sales_amount"))).alias("promoted_sales"),
                sum_or_zero("discount").alias("discount_total")))
    return agg.select("department", "week_start", "lines", "promoted_lines", "sales",
                      "promoted_sales", "discount_total",
                      ratio(F.col("promoted_lines"), F.col("lines")).alias("line_share"),
                      ratio(F.col("promoted_sales"), F.col("sales")).alias("sales_share"))


def product_weekly_velocity(enriched: DataFrame) -> DataFrame:
    """Weekly units and sales per product, ranked by units within department and week."""
    agg = (enriched.groupBy("product_id", _week())
           .agg(F.any_value("department").alias("department"),
                F.sum("quantity").alias("units"), sum_or_zero("sales_amount").alias("sales"),
                F.count_distinct("store_id").alias("stores")))
    w = Window.partitionBy("department", "week_start").orderBy(F.col("units").desc())
    return agg.select("product_id", "week_start", "department", "units", "sales", "stores",
                      F.rank().over(w).alias("dept_rank"))


def returns_by_store(unfloored: DataFrame) -> DataFrame:
    """Weekly returned units and refunds per store, from lines before negatives are floored."""
    returns = unfloored.where(F.col("quantity") < 0)
    neg_sales = F.when(F.col("sales_amount") < 0, F.col("sales_amount"))
    return (returns.groupBy("store_id", _week())
            .agg(F.count(F.lit(1)).alias("return_lines"),
                 (-F.sum("quantity")).alias("units_returned"),
                 (F.lit(0.0) - sum_or_zero(neg_sales)).alias("refund"),
                 F.count_distinct("household_id").alias("households")))


def loyalty_tier_summary(summary: DataFrame) -> DataFrame:
    """Shoppers, trips and spend per loyalty tier; no tier (or no roster row) is the null group."""
    return (summary.groupBy("loyalty_tier")
            .agg(F.count(F.lit(1)).alias("households"), F.sum("total_trips").alias("trips"),
                 sum_or_zero("total_spend").alias("spend"))
            .withColumns({"spend_per_household": ratio(F.col("spend"), F.col("households")),
                          "trips_per_household": ratio(F.col("trips"), F.col("households"))}))


def zip_code_spend(summary: DataFrame, households: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Shopping households and spend per five-digit ZIP code (null: no ZIP or no roster row)."""
    dim = households.select("household_id",
                            F.substring(strip_unicode(F.col("zip_code")), 1, 5).alias("zip5"))
    joined = join_dimension(summary.select("household_id", "total_trips", "total_spend"), dim,
                            "household_id", "left", max_broadcast_rows)
    return (joined.groupBy("zip5")
            .agg(F.count(F.lit(1)).alias("households"), F.sum("total_trips").alias("trips"),
                 sum_or_zero("total_spend").alias("spend")))


def store_weekly_kpis(baskets: DataFrame) -> DataFrame:
    """Per store and week: baskets, shoppers, spend per basket, items per basket and
    the weekend share of baskets (baskets credited to their first store)."""
    weekend = F.weekday(F.col("transaction_date")) >= 5
    return (baskets.groupBy("store_id", _week())
            .agg(F.count(F.lit(1)).alias("baskets"),
                 F.count_distinct("household_id").alias("households"),
                 sum_or_zero("total_spend").alias("spend"),
                 F.sum("item_count").alias("items"),
                 F.count_if(weekend).alias("_weekend"))
            .select("store_id", "week_start", "baskets", "households", "spend",
                    ratio(F.col("spend"), F.col("baskets")).alias("spend_per_basket"),
                    ratio(F.col("items"), F.col("baskets")).alias("items_per_basket"),
                    ratio(F.col("_weekend"), F.col("baskets")).alias("weekend_share")))


def department_basket_penetration(enriched: DataFrame) -> DataFrame:
    """Per week and department: the share of that week's baskets holding the department.

    Distinct (week, department, basket) rows are counted per department and
    divided by the week's basket count, a small per-week table.
    """
    lines = enriched.select(_week(), "department", "basket_id")
    per_dept = (lines.where(F.col("department").isNotNull())
                .select("week_start", "department", "basket_id").distinct()
                .groupBy("week_start", "department").agg(F.count(F.lit(1)).alias("baskets")))
    per_week = (lines.select("week_start", "basket_id").distinct()
                .groupBy("week_start").agg(F.count(F.lit(1)).alias("week_baskets")))
    return (per_dept.join(per_week, "week_start")
            .select("week_start", "department", "baskets", "week_baskets",
                    ratio(F.col("baskets"), F.col("week_baskets")).alias("penetration")))


def sales_restatement(raw: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Daily store sales as first reported beside those with re-sent corrections applied.

    The reported version keeps the first copy of every transaction id, the corrected one the last; both
    are marked in one pass and cleaned alike.  A correction may move a line to another store or day, or
    take it away.  Where nothing was re-sent, both versions are equal.
    """
    lines = null_missing_values(raw.select(*cleaning.TXN_KEYS, "store_id", "transaction_date", "quantity",
                                           "sales_amount", *order)).where(F.col("transaction_id").isNotNull())
    copies = Window.partitionBy("transaction_id").orderBy(*order)
    lines = lines.withColumns({"reported": F.row_number().over(copies) == 1,
                               "corrected": F.lead(F.lit(1)).over(copies).isNull()}).where("reported or corrected")
    clean = cleaning.floor_columns(cleaning.with_dates(cleaning.with_keys(lines)), {"quantity": 0, "sales_amount": 0.0})

    def of(version: str, column: str) -> Column:
        return F.when(F.col(version), F.col(column))

    return (clean.groupBy(strip_unicode(F.col("store_id")).alias("store_id"), "transaction_date")
            .agg(*[F.coalesce(F.sum(of(version, "quantity")), F.lit(0)).alias(f"{version}_units") for version in ("reported", "corrected")],
                 *[sum_or_zero(of(version, "sales_amount")).alias(f"{version}_sales") for version in ("reported", "corrected")]))
