"""How sales respond to promotions and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import ratio
from tillroll.functions.dates import week_start
from tillroll.session import shared_dir


def _on_promotion(min_share: float) -> Column:
    """Whether at least ``min_share`` of a group's lines carry a discount."""
    return F.count_if(F.coalesce(F.col("discount") > 0, F.lit(False))) / F.count(F.lit(1)) >= min_share


def promo_events(clean: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Every product's promotions: unbroken runs of weeks with units before, during and after.

    A week belongs to a promotion when at least ``min_share`` of the product's lines in it carry a discount;
    a week without lines ends one.  ``units_before`` and ``units_after`` are null where the data do not
    reach, so a promotion at the edge is not taken for one without sales around it.
    """
    shared_dir(clean.sparkSession)
    weekly = (clean.groupBy("product_id", week_start(F.col("transaction_date")).alias("week"))
              .agg(F.sum("quantity").alias("units"), _on_promotion(min_share).alias("on"),
                   F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).checkpoint())
    first, last = weekly.agg(F.min("first"), F.max("last")).first()
    by_week = Window.partitionBy("product_id").orderBy("week")

    def beside(weeks: int):
        """Units of the calendar week before (-1) or after (1)."""
        there = F.lag("week", -weeks).over(by_week) == F.date_add("week", 7 * weeks)
        units = F.when(there, F.lag("units", -weeks).over(by_week)).otherwise(0)
        known = F.date_sub("week", 1) >= F.lit(first) if weeks < 0 else F.date_add("week", 7) <= F.lit(last)
        return F.when(known, units)

    # Consecutive weeks keep the same distance to their number within the product.
    run = F.date_sub("week", (7 * F.row_number().over(by_week)).cast("int"))
    return (weekly.withColumns({"before": beside(-1), "after": beside(1)}).where("on").withColumn("run", run)
            .groupBy("product_id", "run")
            .agg(F.min("week").alias("start_week"), F.count(F.lit(1)).alias("weeks"), F.sum("units").alias("units"),
                 F.min_by("before", "week").alias("units_before"), F.max_by("after", "week").alias("units_after"))
            .drop("run"))


def price_elasticity(clean: DataFrame, min_weeks: int = 3, min_spread: float = 0.01) -> DataFrame:
    """Per product, the slope of log weekly units on the log of the weekly price paid.

    The slope is null for products with fewer than ``min_weeks`` weeks or whose log prices span less than
    ``min_spread``.
    """
    weekly = (clean.where((F.col("quantity") > 0) & (F.col("sales_amount") > 0))
              .groupBy("product_id", week_start(F.col("transaction_date")))
              .agg(F.sum("quantity").alias("units"), (F.sum("sales_amount") / F.sum("quantity")).alias("price")))
    measured = weekly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.regr_slope(F.log("units"), F.log("price")).alias("slope"))
    enough = (F.col("weeks") >= min_weeks) & (F.log("max_price") - F.log("min_price") >= min_spread)
    return measured.select("product_id", "weeks", "min_price", "max_price", F.when(
        enough, F.when(F.abs("slope") <= 1e-9, 0.0).otherwise(F.col("slope"))).alias("elasticity"))


def promo_category_effect(enriched: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Mean weekly units of each promoted product, and of the rest of its category, with and without promotion.

    A product's other weeks are those in which its category sold anything.  They are never written out per
    product: what they hold is the category's total less the promotion weeks.
    """
    shared_dir(enriched.sparkSession)
    weekly = (enriched.where("category is not null")
              .groupBy("category", "product_id", week_start(F.col("transaction_date")).alias("week"))
              .agg(F.sum("quantity").alias("units"), _on_promotion(min_share).alias("on")).checkpoint())
    by_week = weekly.groupBy("category", "week").agg(F.sum("units").alias("week_units"))
    totals = by_week.groupBy("category").agg(F.count(F.lit(1)).alias("weeks"), F.sum("week_units").alias("all_units"))
    on = F.col("on")
    products = weekly.join(by_week, ["category", "week"]).groupBy("category", "product_id").agg(
        F.count_if(on).alias("promo_weeks"), F.sum("units").alias("units"),
        F.sum(F.when(on, F.col("units"))).alias("promo_units"), F.sum(F.when(on, F.col("week_units"))).alias("around"))
    own_other, rest_promo = F.col("units") - F.col("promo_units"), F.col("around") - F.col("promo_units")
    return (products.where("promo_weeks > 0").join(totals, "category")
            .withColumn("other_weeks", F.col("weeks") - F.col("promo_weeks"))
            .select("product_id", "category", "promo_weeks", "other_weeks",
                    ratio(F.col("promo_units"), F.col("promo_weeks")).alias("own_promo"),
                    ratio(own_other, F.col("other_weeks")).alias("own_other"),
                    ratio(rest_promo, F.col("promo_weeks")).alias("rest_promo"),
                    ratio(F.col("all_units") - F.col("around") - own_other, F.col("other_weeks")).alias("rest_other")))
