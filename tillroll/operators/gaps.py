"""Sales that should be there and are not: missing deliveries and empty shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

USUAL_WEEKS = 7


def missing_store_days(clean: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Store days with fewer than ``min_share`` of the lines usual for the store on that weekday.

    ``usual_lines`` is the median of the same weekday in the seven weeks before; days without lines count as
    0.  Every day with lines is passed on to the same weekday of the next seven weeks, so days that are missing
    altogether are found without a calendar, and only while the store still has something to be missed.
    """
    shared_dir(clean.sparkSession)
    daily = clean.groupBy("store_id", "transaction_date").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    last = daily.agg(F.max("transaction_date")).first()[0]
    ahead = daily.where("store_id is not null").select(
        "store_id", "transaction_date", "lines", F.explode(F.sequence(F.lit(0), F.lit(USUAL_WEEKS))).alias("weeks"))
    earlier = F.sort_array(F.collect_list(F.when(F.col("weeks") > 0, F.col("lines"))), asc=False)
    return (ahead.groupBy("store_id", F.date_add("transaction_date", 7 * F.col("weeks")).alias("transaction_date"))
            .agg(F.coalesce(F.sum(F.when(F.col("weeks") == 0, F.col("lines"))), F.lit(0)).alias("lines"),
                 F.coalesce(F.get(earlier, F.lit(USUAL_WEEKS // 2)), F.lit(0)).alias("usual_lines"))
            .where((F.col("transaction_date") <= F.lit(last)) & (F.col("lines") < min_share * F.col("usual_lines"))))


def shelf_gaps(clean: DataFrame, min_units: float = 5) -> DataFrame:
    """Runs of open days on which a store sold nothing of a product it sells, with the units probably lost.

    A store is open on days when it sells anything, so a missing delivery is no gap.  Each sale looks ahead to
    the product's next one in the store; the open days in between are the gap, and no day without a sale is
    ever written out.
    """
    shared_dir(clean.sparkSession)
    sold = (clean.where((F.col("quantity") > 0) & F.col("store_id").isNotNull())
            .groupBy("store_id", "product_id", "transaction_date").agg(F.sum("quantity").alias("units")).checkpoint())
    by_day = Window.partitionBy("store_id").orderBy("transaction_date")
    whole = Window.partitionBy("store_id")
    open_days = (sold.select("store_id", "transaction_date").distinct()
                 .withColumns({"number": F.row_number().over(by_day), "day_before": F.lag("transaction_date").over(by_day),
                               "day_after": F.lead("transaction_date").over(by_day)})
                 .withColumns({"last_number": F.max("number").over(whole), "last_day": F.max("transaction_date").over(whole)}))
    by_sale = Window.partitionBy("store_id", "product_id").orderBy("number")
    product = Window.partitionBy("store_id", "product_id")
    days = F.col("last_number") - F.min("number").over(product) + 1
    gap = F.coalesce(F.lead("number").over(by_sale), F.col("last_number") + 1) - F.col("number") - 1
    return (sold.join(open_days, ["store_id", "transaction_date"])
            .select("store_id", "product_id", F.col("day_after").alias("start_date"),
                    F.coalesce(F.lead("day_before").over(by_sale), "last_day").alias("end_date"),
                    gap.cast("long").alias("open_days"), (F.sum("units").over(product) * gap / days).alias("expected_units"))
            .where((F.col("open_days") > 0) & (F.col("expected_units") >= min_units)))
