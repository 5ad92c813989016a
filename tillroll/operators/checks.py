"""Data checks and reconciliations: stage counts, unmatched products, duplicates,
conflicting deliveries, orphan and late lines, price deviations and spend agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.dates import utc_date
from tillroll.functions.text import null_missing_values, null_token, strip_unicode
from tillroll.operators import cleaning
from tillroll.session import DEFAULT_BROADCAST_ROWS, join_dimension


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows after each cleaning stage of transaction lines, then baskets and households.

    Stages: raw, deduplicated (first copy per id, lines without an id counting as
    copies of each other), keys_present, dated (the clean lines), baskets and
    households.  All but the first come from one pass over the first lines, which
    are counted per household and day: that is a basket.
    """
    unnamed = null_token(F.col("transaction_id")).isNull()
    landed = raw.agg(F.count(F.lit(1)).alias("raw"), F.max(unnamed.cast("int")).alias("unnamed"))
    dated = F.col("_dated")
    per_basket = (cleaning.first_lines(raw)
                  .groupBy("_dated", F.when(dated, strip_unicode(F.col("household_id"))).alias("household_id"),
                           F.when(dated, F.col("transaction_date")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_keyed").alias("keyed")))
    firsts = per_basket.agg(F.sum("lines").alias("named"), F.sum("keyed").alias("keys_present"),
                            F.sum(F.when(dated, F.col("lines"))).alias("dated"), F.count_if(dated).alias("baskets"),
                            F.count_distinct("household_id").alias("households"))
    both = landed.unionByName(firsts, allowMissingColumns=True).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in landed.columns + firsts.columns])
    both = both.withColumn("deduplicated", F.col("named") + F.col("unnamed"))
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for s in ("raw", "deduplicated", "keys_present", "dated", "baskets", "households")
    ])).alias("s")).select("s.stage", "s.rows")


def unmatched_products(enriched: DataFrame, products: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines, lines with a null department, true orphan lines and orphan products."""
    ids = products.select("product_id", F.lit(True).alias("_known"))
    joined = join_dimension(enriched.select("product_id", "department"), ids, "product_id",
                            "left", max_broadcast_rows)
    orphan = F.col("_known").isNull()
    return joined.agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("department").isNull()).alias("null_department_lines"),
                      F.count_if(orphan).alias("orphan_lines"),
                      F.count_distinct(F.when(orphan, F.col("product_id")))
                      .alias("orphan_products"))


def spend_reconciliation(enriched: DataFrame, baskets: DataFrame,
                         summary: DataFrame) -> DataFrame:
    """Spend, items and trips at line, basket and household level, and whether they agree.

    Each level is one aggregate row; the three rows are combined into a single
    row and laid out again, so the comparison needs no join.
    """
    lines = enriched.agg(sum_or_zero("sales_amount").alias("lines_spend"),
                         F.sum("quantity").cast("bigint").alias("lines_items"),
                         F.count_distinct("basket_id").alias("lines_trips"))
    bsk = baskets.agg(sum_or_zero("total_spend").alias("baskets_spend"),
                      F.sum("item_count").cast("bigint").alias("baskets_items"),
                      F.count(F.lit(1)).alias("baskets_trips"))
    hh = summary.agg(sum_or_zero("total_spend").alias("households_spend"),
                     F.sum(F.round(F.col("total_trips") * F.col("avg_basket_size")))
                     .cast("bigint").alias("households_items"),
                     F.sum("total_trips").cast("bigint").alias("households_trips"))
    levels = ("lines", "baskets", "households")
    cols = [f"{lvl}_{m}" for lvl in levels for m in ("spend", "items", "trips")]
    one = (lines.unionByName(bsk, allowMissingColumns=True)
           .unionByName(hh, allowMissingColumns=True)
           .agg(*[F.max(c).alias(c) for c in cols]))

    def close(a, b):
        return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))

    def level(lvl):
        spend, items, trips = (F.col(f"{lvl}_{m}") for m in ("spend", "items", "trips"))
        ok = (close(spend, F.col("lines_spend")) & (items == F.col("lines_items"))
              & (trips == F.col("lines_trips")))
        return F.struct(F.lit(lvl).alias("level"), spend.alias("spend"), items.alias("items"),
                        trips.alias("trips"), F.coalesce(ok, F.lit(False)).alias("matches"))

    return one.select(F.inline(F.array(*[level(lvl) for lvl in levels])))


def duplicate_transaction_ids(enriched: DataFrame) -> DataFrame:
    """Transaction ids on more than one enriched line (ids equal only after trimming)."""
    return (enriched.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def catalog_conflicts(raw_products: DataFrame, dim: DataFrame) -> DataFrame:
    """Trimmed product ids delivered more than once, with how their rows disagree."""
    df = null_missing_values(raw_products).withColumn("_tid", strip_unicode(F.col("product_id")))
    agg = (df.where(F.col("_tid").isNotNull()).groupBy("_tid")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("unit_price").alias("distinct_prices"),
                F.count_distinct(F.upper(strip_unicode(F.col("department"))))
                .alias("distinct_departments"),
                F.count_if(F.col("product_id") != F.col("_tid")).alias("padded_rows"))
           .where(F.col("rows") > 1))
    # line_no of the row the product dimension keeps for the unpadded id.
    kept = (cleaning.keep_first(df, "product_id", ("line_no",))
            .where(F.col("product_name").isNotNull())
            .select(F.col("product_id").alias("_tid"), F.col("line_no").alias("kept_line_no")))
    return (agg.join(kept, "_tid", "left")
            .select(F.col("_tid").alias("product_id"), "rows", "distinct_prices",
                    "distinct_departments", "padded_rows", "kept_line_no"))


def roster_conflicts(raw_households: DataFrame) -> DataFrame:
    """Households delivered more than once, with how their rows disagree and the kept line."""
    df = null_missing_values(raw_households)
    return (df.where(F.col("household_id").isNotNull()).groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.upper(strip_unicode(F.col("loyalty_tier"))))
                 .alias("distinct_tiers"),
                 F.count_distinct("household_size").alias("distinct_sizes"),
                 F.min("line_no").alias("kept_line_no"))
            .where(F.col("rows") > 1))


def orphan_households(enriched: DataFrame, households: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Shopping households missing from the cleaned roster, with lines, baskets and spend."""
    known = households.select("household_id")
    rows = known.count()
    side = F.broadcast(known) if rows <= max_broadcast_rows else known
    orphans = enriched.join(side, "household_id", "left_anti")
    return (orphans.groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("basket_id").alias("baskets"),
                 sum_or_zero("sales_amount").alias("spend"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date")))


def late_lines(clean: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Clean lines whose file landed more than ``max_lag_days`` after the purchase day (UTC)."""
    lag = F.datediff(utc_date(F.col("received_at")), F.col("transaction_date"))
    return (clean.withColumn("lag_days", lag).where(F.col("lag_days") > max_lag_days)
            .select("transaction_id", "store_id", "transaction_date", "received_at", "file_name",
                    "line_no", "lag_days"))


def price_deviation_lines(enriched: DataFrame, max_deviation: float = 0.2) -> DataFrame:
    """Lines whose paid unit price (before discount) strays from the catalog price."""
    paid = ((F.col("sales_amount") + F.coalesce(F.col("discount"), F.lit(0.0)))
            / F.col("quantity"))
    eligible = ((F.col("quantity") > 0) & F.col("sales_amount").isNotNull()
                & (F.col("unit_price") > 0))
    df = (enriched.where(eligible)
          .withColumn("paid_unit_price", paid)
          .withColumn("deviation", F.col("paid_unit_price") / F.col("unit_price") - 1))
    return (df.where(F.abs(F.col("deviation")) > max_deviation)
            .select("file_name", "line_no", "transaction_id", "product_id", "store_id", "quantity",
                    "unit_price", "paid_unit_price", "deviation"))
