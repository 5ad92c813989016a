"""Household behaviour reports over enriched lines, baskets and household summaries.

Per-household windows are partitioned by household and hold at most one row
per active day or week, so even the busiest card stays a small partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import ratio, sum_or_zero
from tillroll.functions.dates import week_start
from tillroll.operators.ranking import global_row_number
from tillroll.session import shared_dir, stored

def _week():
    return week_start(F.col("transaction_date")).alias("week_start")


def latest_date(df: DataFrame, column: str = "transaction_date"):
    """The latest date in ``column``: one aggregate value brought to the driver."""
    return df.agg(F.max(column)).first()[0]


def household_weekly(enriched: DataFrame) -> DataFrame:
    """Spend, trips, items and items per trip per household and Monday-start week."""
    return (enriched.groupBy("household_id", _week())
            .agg(sum_or_zero("sales_amount").alias("spend"),
                 F.count_distinct("basket_id").alias("trips"),
                 F.sum("quantity").alias("items"))
            .withColumn("items_per_trip", ratio(F.col("items"), F.col("trips"))))


def category_mix(enriched: DataFrame) -> DataFrame:
    """Spend and lines per household, week and category, with the category's share of the week."""
    agg = (enriched.groupBy("household_id", _week(), "category")
           .agg(sum_or_zero("sales_amount").alias("spend"), F.count(F.lit(1)).alias("lines")))
    total = F.sum("spend").over(Window.partitionBy("household_id", "week_start"))
    return agg.withColumn("share", ratio(F.col("spend"), total))


def category_affinity(enriched: DataFrame) -> DataFrame:
    """Household's spend share in a category over the category's share of all spend.

    Category totals (one row per category) are joined back as their measured
    size suggests, without counting them first; the grand total is their sum,
    taken over that small table.
    """
    lines = enriched.where(F.col("category").isNotNull() & F.col("sales_amount").isNotNull())
    hh = (lines.groupBy("household_id", "category")
          .agg(F.sum("sales_amount").alias("household_spend")))
    hh = hh.withColumn("household_total",
                       F.sum("household_spend").over(Window.partitionBy("household_id")))
    cats = hh.groupBy("category").agg(F.sum("household_spend").alias("category_total"))
    # The category table has one row per category, so this total is cheap.
    cats = cats.withColumn("grand_total", F.sum("category_total").over(Window.partitionBy()))
    joined = hh.join(cats, "category")
    affinity = ratio(ratio(F.col("household_spend"), F.col("household_total")),
                     ratio(F.col("category_total"), F.col("grand_total")))
    return joined.select("household_id", "category", "household_spend", "household_total",
                         affinity.alias("affinity"))


def weekend_weekday_split(baskets: DataFrame) -> DataFrame:
    """Per household: spend and trips on weekend and weekday baskets, and the weekend share.

    A basket is one day, so its weekend flag is its date's; working from
    baskets avoids counting two distinct sets over raw lines.
    """
    weekend = F.weekday(F.col("transaction_date")) >= 5
    agg = (baskets.groupBy("household_id")
           .agg(sum_or_zero(F.when(weekend, F.col("total_spend"))).alias("weekend_spend"),
                sum_or_zero(F.when(~weekend, F.col("total_spend"))).alias("weekday_spend"),
                F.count_if(weekend).alias("weekend_trips"),
                F.count_if(~weekend).alias("weekday_trips")))
    return agg.withColumn("weekend_share",
                          ratio(F.col("weekend_spend"),
                                F.col("weekend_spend") + F.col("weekday_spend")))


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Baskets per item_count, their share, and the cumulative share up to that size.

    The histogram has one row per distinct basket size, a small table, so its
    running total is a window over that table alone.
    """
    hist = baskets.groupBy("item_count").agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy())
    running = F.sum("baskets").over(Window.orderBy(F.col("item_count").asc_nulls_first())
                                    .rowsBetween(Window.unboundedPreceding, 0))
    return hist.select("item_count", "baskets", ratio(F.col("baskets"), total).alias("share"),
                       ratio(running, total).alias("cumulative_share"))


def rolling_active_households(baskets: DataFrame, days: int = 7) -> DataFrame:
    """Per calendar day: households and baskets in the trailing ``days`` days, and trips that day.

    Each basket is fanned out to the ``days`` days whose window holds it (a
    fixed factor), then counted per day; a calendar built from the date range
    fills days without baskets.
    """
    fan = baskets.select("household_id", "transaction_date",
                         F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
    fan = fan.withColumn("day", F.date_add(F.col("transaction_date"), F.col("_k")))
    per_day = (fan.groupBy("day")
               .agg(F.count_distinct("household_id").alias("active_households"),
                    F.count(F.lit(1)).alias("baskets_7d"),
                    F.count_if(F.col("_k") == 0).alias("trips_today")))
    calendar = (baskets.agg(F.min("transaction_date").alias("lo"),
                            F.max("transaction_date").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    return (calendar.join(per_day, "day", "left")
            .select("day",
                    F.coalesce("active_households", F.lit(0)).alias("active_households"),
                    F.coalesce("baskets_7d", F.lit(0)).alias("baskets_7d"),
                    F.coalesce("trips_today", F.lit(0)).alias("trips_today")))


def _score(rank: Column, n: Column) -> Column:
    return (5 - F.floor(5 * (rank - 1) / n)).cast("int")


def household_rfm(summary: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores 1-5 (5 best).

    Ranks are exact global positions (ties by household_id), computed without
    an unpartitioned window.
    """
    shared_dir(summary.sparkSession)
    # One stored copy of the measures feeds the three rankings and the count.
    base = summary.select(
        "household_id",
        F.datediff(F.lit(as_of), F.col("last_visit")).alias("recency_days"),
        F.col("total_trips").alias("frequency"), F.col("total_spend").alias("monetary")
    ).checkpoint()
    hid = F.col("household_id")
    ranked = global_row_number(base, [F.col("recency_days").asc(), hid], "_r")
    ranked = global_row_number(ranked, [F.col("frequency").desc(), hid], "_f")
    ranked = global_row_number(ranked, [F.col("monetary").desc(), hid], "_m")
    n_rows = base.count()
    return ranked.select("household_id", "recency_days", "frequency", "monetary",
                         _score(F.col("_r"), F.lit(n_rows)).alias("r_score"),
                         _score(F.col("_f"), F.lit(n_rows)).alias("f_score"),
                         _score(F.col("_m"), F.lit(n_rows)).alias("m_score"))


def _household_weeks(baskets: DataFrame) -> DataFrame:
    """One row per household and active week, with its baskets and its first week."""
    hw = baskets.groupBy("household_id", _week()).agg(F.count(F.lit(1)).alias("baskets"))
    return hw.withColumn("first_week",
                         F.min("week_start").over(Window.partitionBy("household_id")))


def household_cohort_retention(baskets: DataFrame) -> DataFrame:
    """Share of each first-trip-week cohort active in each later week, zero weeks included."""
    # Stored once, as the last week, the cohorts and their activity all come from it.
    hw = stored(_household_weeks(baskets).select(
        "week_start", "first_week", (F.datediff("week_start", "first_week") / 7).cast("int").alias("weeks_since")), "household-weeks")
    active = (hw.groupBy(F.col("first_week").alias("cohort_week"), "weeks_since")
              .agg(F.count(F.lit(1)).alias("active")))
    last_week = F.lit(latest_date(hw, "week_start"))
    cohorts = (hw.where(F.col("weeks_since") == 0)
               .groupBy(F.col("first_week").alias("cohort_week"))
               .agg(F.count(F.lit(1)).alias("cohort_size")))
    grid = cohorts.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7)
                             .cast("int"))).alias("weeks_since"))
    out = grid.join(active, ["cohort_week", "weeks_since"], "left")
    active_n = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    return out.select("cohort_week", "weeks_since", "cohort_size", active_n.alias("active"),
                      ratio(active_n, F.col("cohort_size")).alias("retention"))


def new_households_weekly(baskets: DataFrame) -> DataFrame:
    """Per week: active households, first-time households, returning households and baskets."""
    hw = _household_weeks(baskets)
    return (hw.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if(F.col("week_start") == F.col("first_week")).alias("new"),
                 F.sum("baskets").alias("baskets"))
            .select("week_start", "active", "new", (F.col("active") - F.col("new"))
                    .alias("returning"), "baskets"))


def household_interpurchase_gap(baskets: DataFrame) -> DataFrame:
    """Days between consecutive trips for households with two or more trips."""
    w = Window.partitionBy("household_id").orderBy("transaction_date")
    gaps = (baskets.select("household_id", "transaction_date")
            .withColumn("gap", F.datediff("transaction_date",
                                          F.lag("transaction_date").over(w)))
            .where(F.col("gap").isNotNull()))
    return (gaps.groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("gaps_count"), F.avg("gap").alias("mean_gap"),
                 F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"),
                 F.percentile(F.col("gap"), F.lit(0.5)).alias("median_gap")))


def lapsed_households(summary: DataFrame, as_of, lapse_days: int = 28) -> DataFrame:
    """Households whose last trip is more than ``lapse_days`` before ``as_of``."""
    days_since = F.datediff(F.lit(as_of), F.col("last_visit"))
    return (summary.where(days_since > lapse_days)
            .select("household_id", "last_visit", days_since.alias("days_since"),
                    "total_trips", "total_spend", "loyalty_tier"))


def household_store_loyalty(enriched: DataFrame, baskets: DataFrame) -> DataFrame:
    """Stores used per household and the share of its trips at its favourite store.

    The favourite store is the non-null store of the most baskets (ties to
    the smallest id), so its trips are that largest basket count; both come
    from one aggregation of per-store basket counts.  stores_visited counts
    the stores on the household's lines.
    """
    per_store = baskets.groupBy("household_id", "store_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("store_id").isNotNull()
    fav = (per_store.groupBy("household_id")
           .agg(F.sum("n").alias("total_trips"),
                F.min_by(F.col("store_id"), F.when(known, F.struct(-F.col("n"), F.col("store_id"))))
                .alias("favorite_store"),
                F.max(F.when(known, F.col("n"))).alias("_fav_trips")))
    stores = (enriched.where(F.col("store_id").isNotNull())
              .select("household_id", "store_id").distinct()
              .groupBy("household_id").agg(F.count(F.lit(1)).alias("stores_visited")))
    out = fav.join(stores, "household_id", "left")
    share = F.when(F.col("favorite_store").isNotNull(),
                   ratio(F.col("_fav_trips"), F.col("total_trips")))
    return out.select("household_id",
                      F.coalesce(F.col("stores_visited"), F.lit(0)).alias("stores_visited"),
                      "favorite_store", share.alias("favorite_share"))


def household_weekly_change(weekly: DataFrame) -> DataFrame:
    """Spend change between each household's consecutive active weeks."""
    w = Window.partitionBy("household_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_spend = F.lag("spend").over(w)
    out = weekly.select("household_id", "week_start", "spend",
                        prev_week.alias("prev_week_start"), prev_spend.alias("prev_spend"))
    return (out.where(F.col("prev_week_start").isNotNull())
            .select("household_id", "week_start", "prev_week_start",
                    (F.datediff("week_start", "prev_week_start") / 7).cast("int")
                    .alias("weeks_between"),
                    "spend", "prev_spend", (F.col("spend") - F.col("prev_spend")).alias("change"),
                    ratio(F.col("spend") - F.col("prev_spend"), F.col("prev_spend"))
                    .alias("pct_change")))


def household_cumulative_spend(baskets: DataFrame) -> DataFrame:
    """Running trip number and cumulative spend over each household's baskets by date."""
    w = (Window.partitionBy("household_id").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return baskets.select("basket_id", "household_id", "transaction_date",
                          F.row_number().over(Window.partitionBy("household_id")
                                              .orderBy("transaction_date")).alias("trip_number"),
                          F.sum("total_spend").over(w).alias("cumulative_spend"))


def product_penetration(enriched: DataFrame) -> DataFrame:
    """Share of shopping households buying each product, and buyers on two or more days."""
    # One stored row per buyer of a product gives both the households and the buyers.  Only whether a buyer
    # came on a second day counts, which its first and last day tell.
    day = F.col("transaction_date")
    per_buyer = stored(enriched.groupBy("product_id", "household_id")
                       .agg((F.min(day) < F.max(day)).alias("_again")), "product-buyers")
    total = per_buyer.agg(F.count_distinct("household_id")).first()[0]
    return (per_buyer.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if("_again").alias("repeat_buyers"))
            .withColumns({"penetration": ratio(F.col("buyers"), F.lit(total)),
                          "repeat_rate": ratio(F.col("repeat_buyers"), F.col("buyers"))}))
