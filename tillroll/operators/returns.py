"""Returned lines matched to the purchases they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import TXN_ORDER, order_key

_PAIR = ("household_id", "product_id")


def return_matches(unfloored: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Each returned line with the household's latest purchase of the product up to that day.

    ``unfloored`` holds clean lines whose negative quantities were kept.  Lines are first brought down to
    one row per household, product and day, so the search backwards sorts days and never the lines of a
    busy household.  Of several purchases on a day the last in source order counts; quantities are not
    netted.  A return without an earlier purchase has nulls.
    """
    bought = F.when(F.col("quantity") > 0, order_key(order))
    days = (unfloored.where(F.col("quantity") != 0).groupBy(*_PAIR, "transaction_date")
            .agg(F.max_by("transaction_id", bought).alias("transaction_id"), F.count(bought).alias("purchases"),
                 F.bool_or(F.col("quantity") < 0).alias("returned")))
    purchase = F.when(F.col("purchases") > 0, F.struct("transaction_id", "transaction_date"))
    so_far = Window.partitionBy(*_PAIR).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    matches = (days.withColumn("match", F.last(purchase, ignorenulls=True).over(so_far)).where("returned")
               .select(*_PAIR, F.col("transaction_date").alias("return_date"),
                       F.col("match.transaction_id").alias("purchase_transaction_id"),
                       F.col("match.transaction_date").alias("purchase_date")))
    returns = unfloored.where(F.col("quantity") < 0).select(
        "file_name", "line_no", *_PAIR, F.col("transaction_date").alias("return_date"), (-F.col("quantity")).alias("units_returned"))
    return returns.join(matches, [*_PAIR, "return_date"], "left").select(
        "file_name", "line_no", *_PAIR, "return_date", "units_returned", "purchase_transaction_id", "purchase_date",
        F.datediff("return_date", "purchase_date").alias("days_since_purchase"))
