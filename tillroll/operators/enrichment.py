"""Enrichment of clean lines with product attributes and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import DEFAULT_BROADCAST_ROWS, join_dimension

PRODUCT_ATTRIBUTES = ("department", "category", "brand", "unit_price")


def basket_key(household: str = "household_id", day: str = "transaction_date"):
    """household_id, '_', the ISO date: a household's whole day is one basket."""
    return F.concat(F.col(household), F.lit("_"), F.date_format(F.col(day), "yyyy-MM-dd"))


def enrich_transactions(transactions: DataFrame, products: DataFrame,
                        max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Clean lines with product attributes, line_total, weekday, weekend flag and basket_id.

    A left join on exact product_id keeps every line; unmatched lines get null
    attributes.  If the lines carry their own ``unit_price`` it drives
    line_total and the catalog's becomes ``unit_price_product``.
    """
    dim = products.select("product_id", *PRODUCT_ATTRIBUTES)
    clashes = [c for c in PRODUCT_ATTRIBUTES if c in transactions.columns]
    for c in clashes:
        dim = dim.withColumnRenamed(c, f"{c}_product")
    df = join_dimension(transactions, dim, "product_id", "left", max_broadcast_rows)
    d = F.col("transaction_date")
    attributes = [c for c in dim.columns if c != "product_id"]
    return df.select(
        *transactions.columns, *attributes,
        (F.col("quantity") * F.col("unit_price")).alias("line_total"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        basket_key().alias("basket_id"))


FACT_COLUMNS = ("order_id", "household_id", "product_id", "quantity", "unit_price", "discount",
                "transaction_date", "line_total")


def fact_transactions(enriched: DataFrame) -> DataFrame:
    """Star-schema fact rows: net line value quantity × unit_price − discount.

    A null discount counts as 0; the value is not floored and is null when the
    product has no catalog price.
    """
    net = F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0.0))
    return enriched.withColumn("line_total", net).select(*FACT_COLUMNS)
