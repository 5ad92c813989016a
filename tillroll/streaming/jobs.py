"""The stream jobs: deduplication, basket totals with late-line dropping, hourly
arrivals, running household spend, late-file alerts and store-day totals.

Each job is a streaming query checkpointed under ``checkpoint``; its results
go to tables under ``warehouse`` that are idempotent per micro-batch, so a run
stopped at any point and started again neither loses nor repeats results.
The ``*_from`` functions return the final tables after the stream drains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.dates import parse_date, utc_date, utc_midnight
from tillroll.functions.text import null_missing_values, strip_text_columns, strip_unicode
from tillroll.operators.enrichment import basket_key
from tillroll.session import new_work_path
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import TRANSACTIONS
from tillroll.streaming.landing import (BatchVersionedTable, read_landed, run_until_drained,
                                        store_first_lines)

LINE_COLUMNS = ("transaction_id", "household_id", "product_id", "store_id", "transaction_date",
                "quantity", "sales_amount", "order_id", "discount", "received_at", "file_name",
                "line_no")


def clean_first_lines(first: DataFrame) -> DataFrame:
    """Cleaning steps 3 to 6 applied to first copies: keys, dates, floors, trimming."""
    df = (first.na.drop(subset=["transaction_id", "household_id", "product_id"])
          .withColumn("transaction_date", parse_date(F.col("transaction_date")))
          .where(F.col("transaction_date").isNotNull()))
    df = df.withColumns({
        "quantity": F.when(F.col("quantity") < 0, F.lit(0).cast("bigint"))
                     .otherwise(F.col("quantity")),
        "sales_amount": F.when(F.col("sales_amount") < 0, F.lit(0.0))
                         .otherwise(F.col("sales_amount")),
    })
    return strip_text_columns(df)


def _merge_sums(current: DataFrame | None, batch: DataFrame, keys: list[str],
                sums: list[str], maxes: list[str] = ()) -> DataFrame:
    both = batch if current is None else current.unionByName(batch.select(*current.columns))
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxes]
    return both.groupBy(*keys).agg(*aggs).select(*batch.columns)


def _latest_per_key(current: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with equal keys (nulls equal)."""
    tagged = batch.withColumn("_new", F.lit(1))
    if current is not None:
        tagged = current.withColumn("_new", F.lit(0)).unionByName(
            tagged.select(*current.columns, "_new"))
    w = Window.partitionBy(*keys).orderBy(F.col("_new").desc())
    return (tagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "_new"))


# Deduplication ---------------------------------------------------------------

def dedup_lines(lines: DataFrame, warehouse: Warehouse, checkpoint: str,
                table: str = "dedup_lines"):
    """Pass on each transaction id's first line once, into an append-only table.

    Each micro-batch appends its new first lines as its own folder, written
    with overwrite so a replayed batch rewrites the same rows.
    """
    target = warehouse.path(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_first_lines(batch, batch_id, target)

    writer = lines.writeStream.foreachBatch(write)
    return run_until_drained(writer, checkpoint)


def read_dedup_lines(spark: SparkSession, warehouse: Warehouse,
                     table: str = "dedup_lines") -> DataFrame:
    """The deduplicated lines passed on by the stream, without batch folders."""
    return spark.read.parquet(warehouse.path(table)).select(*LINE_COLUMNS)


# Basket totals with late lines dropped ---------------------------------------

def baskets_with_cutoff(lines: DataFrame, warehouse: Warehouse, checkpoint: str,
                        delay_days: int = 3):
    """Running basket totals from clean lines; lines landing ``delay_days`` + 1 days
    or more after 00:00 UTC of their purchase day are late, dropped and counted."""
    baskets = BatchVersionedTable(warehouse, "stream_baskets")
    late = BatchVersionedTable(warehouse, "stream_late_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = clean_first_lines(store_first_lines(batch, batch_id, f"{checkpoint}/first_lines"))
        cutoff = utc_midnight(F.date_add(F.col("transaction_date"), delay_days + 1))
        flagged = clean.withColumn("_late", F.col("received_at") >= cutoff)
        on_time = flagged.where(~F.col("_late"))
        part = (on_time.groupBy(basket_key().alias("basket_id"), "household_id",
                                "transaction_date")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("item_count"),
                     sum_or_zero("sales_amount").alias("total_spend")))
        late_n = flagged.agg(F.count_if(F.col("_late")).alias("late_lines"))
        baskets.apply(batch_id, lambda cur: _merge_sums(
            cur, part, ["basket_id", "household_id", "transaction_date"],
            ["lines", "item_count", "total_spend"]))
        late.apply(batch_id, lambda cur: late_n if cur is None else
                   cur.unionByName(late_n).agg(F.sum("late_lines").alias("late_lines")))

    writer = lines.writeStream.foreachBatch(write)
    return run_until_drained(writer, checkpoint)


def read_late_line_count(warehouse: Warehouse) -> int:
    """Lines the basket stream has dropped as late so far."""
    return warehouse.read("stream_late_lines").first()["late_lines"]


# Hourly arrivals ---------------------------------------------------------------

def hourly_arrivals(lines: DataFrame, warehouse: Warehouse, checkpoint: str):
    """Lines, files and sales per store in tumbling one-hour windows of received_at.

    The streaming aggregation keeps one row per window, store and file; each
    micro-batch replaces the updated rows in a keyed table, and the final
    report counts files per window and store.  There is no watermark, since files
    may be read in any order and every landed line counts; state holds one row
    per window, store and file.
    """
    table = BatchVersionedTable(warehouse, "stream_hourly_files")
    store = strip_unicode(F.col("store_id"))
    sales = F.when(~F.isnan(F.col("sales_amount")), F.col("sales_amount"))
    agg = (null_missing_values(lines)
           .groupBy(F.window("received_at", "1 hour").alias("w"), store.alias("store_id"),
                    "file_name")
           .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(sales).alias("sales"))
           .select(F.col("w.start").alias("window_start"), "store_id", "file_name", "lines",
                   "sales"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, lambda cur: _latest_per_key(
            cur, batch, ["window_start", "store_id", "file_name"]))

    writer = agg.writeStream.outputMode("update").foreachBatch(write)
    return run_until_drained(writer, checkpoint)


def read_hourly_arrivals(warehouse: Warehouse) -> DataFrame:
    """Lines, files and sales per hourly arrival window and store, from the stored partials."""
    return (warehouse.read("stream_hourly_files").groupBy("window_start", "store_id")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
                 sum_or_zero("sales").alias("sales")))


# Running household spend -------------------------------------------------------

def household_running_spend(lines: DataFrame, warehouse: Warehouse, checkpoint: str):
    """Lines, spend and latest arrival per household from clean lines, updated in place."""
    table = BatchVersionedTable(warehouse, "stream_household_spend")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = clean_first_lines(store_first_lines(batch, batch_id, f"{checkpoint}/first_lines"))
        part = (clean.groupBy("household_id")
                .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("sales_amount").alias("spend"),
                     F.max("received_at").alias("last_received_at")))
        table.apply(batch_id, lambda cur: _merge_sums(cur, part, ["household_id"],
                                                      ["lines", "spend"], ["last_received_at"]))

    writer = lines.writeStream.foreachBatch(write)
    return run_until_drained(writer, checkpoint)


# Late files ------------------------------------------------------------------

def late_files(lines: DataFrame, warehouse: Warehouse, checkpoint: str):
    """Per landing file: first arrival, latest readable purchase day and lines, kept
    up to date in a keyed table; read_late_files applies the lag limit."""
    table = BatchVersionedTable(warehouse, "stream_file_arrivals")
    agg = (lines.groupBy("file_name")
           .agg(F.min("received_at").alias("first_received_at"),
                F.max(parse_date(F.col("transaction_date"))).alias("max_transaction_date"),
                F.count(F.lit(1)).alias("lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, lambda cur: _latest_per_key(cur, batch, ["file_name"]))

    writer = agg.writeStream.outputMode("update").foreachBatch(write)
    return run_until_drained(writer, checkpoint)


def read_late_files(warehouse: Warehouse, max_lag_days: int = 2) -> DataFrame:
    """Landing files whose first arrival lags their latest purchase day by more than the limit."""
    df = warehouse.read("stream_file_arrivals")
    lag = F.datediff(utc_date(F.col("first_received_at")), F.col("max_transaction_date"))
    return (df.where(F.col("max_transaction_date").isNotNull())
            .withColumn("lag_days", lag).where(F.col("lag_days") > max_lag_days)
            .select("file_name", "first_received_at", "max_transaction_date", "lag_days",
                    "lines"))


# Store-day totals --------------------------------------------------------------

def store_day_totals(lines: DataFrame, warehouse: Warehouse, checkpoint: str):
    """Per store and day: lines, units, sales, trips and households, upserted per batch.

    Sums merge directly; distinct households need the distinct (store, day,
    household) tuples, which each batch appends under its purchase-day and
    batch partitions.  Only the days a batch touches are re-counted.
    """
    sums = BatchVersionedTable(warehouse, "stream_store_day_totals")
    tuples_path = warehouse.path("stream_store_day_shoppers")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = clean_first_lines(store_first_lines(batch, batch_id, f"{checkpoint}/first_lines"))
        if sums.applied(batch_id):
            return
        shoppers = clean.select("store_id", "transaction_date", "household_id").distinct()
        # One task writes a day, or every task would add a file to each of them.
        (shoppers.repartition("transaction_date").withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("transaction_date", "_batch").parquet(tuples_path))
        days = [r[0] for r in clean.select("transaction_date").distinct().collect()]
        spark = batch.sparkSession
        counted = None
        if days:
            stored = spark.read.parquet(tuples_path).where(F.col("transaction_date").isin(days))
            counted = (stored.where(F.col("_batch") <= batch_id)
                       .groupBy("store_id", "transaction_date")
                       .agg(F.count_distinct("household_id").alias("households")))
        part = (clean.groupBy("store_id", "transaction_date")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                     sum_or_zero("sales_amount").alias("sales")))

        def build(cur):
            merged = _merge_sums(None if cur is None else cur.drop("trips", "households"),
                                 part, ["store_id", "transaction_date"],
                                 ["lines", "units", "sales"])
            if counted is None:
                return cur
            on = (merged["store_id"].eqNullSafe(counted["store_id"])
                  & (merged["transaction_date"] == counted["transaction_date"]))
            fresh = merged.join(counted, on, "inner").select(
                merged["store_id"], merged["transaction_date"], "lines", "units", "sales",
                F.col("households").alias("trips"), "households")
            return _latest_per_key(cur, fresh, ["store_id", "transaction_date"])

        if counted is not None:
            sums.apply(batch_id, build)

    writer = lines.writeStream.foreachBatch(write)
    return run_until_drained(writer, checkpoint)


# (spark, data_dir) forms: stream the landed lines table and return final tables --

def _setup(spark: SparkSession, data_dir: str, label: str):
    root = new_work_path(spark, label)
    lines = read_landed(spark, os.path.join(data_dir, f"{TRANSACTIONS}.parquet"))
    return lines, Warehouse(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines and return each transaction id's first line."""
    lines, wh, ck = _setup(spark, data_dir, "stream-dedup")
    dedup_lines(lines, wh, ck)
    return read_dedup_lines(spark, wh)


def stream_baskets_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean lines into basket totals, dropping late lines; the final basket table."""
    lines, wh, ck = _setup(spark, data_dir, "stream-baskets")
    baskets_with_cutoff(lines, wh, ck, delay_days=3)
    return wh.read("stream_baskets")


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed lines into hourly arrival windows per store; the final report."""
    lines, wh, ck = _setup(spark, data_dir, "stream-hourly")
    hourly_arrivals(lines, wh, ck)
    return read_hourly_arrivals(wh)


def stream_household_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean lines into a keyed household spend table; the final table."""
    lines, wh, ck = _setup(spark, data_dir, "stream-household")
    household_running_spend(lines, wh, ck)
    return wh.read("stream_household_spend")


def stream_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed lines per file and return the late-file alerts."""
    lines, wh, ck = _setup(spark, data_dir, "stream-late-files")
    late_files(lines, wh, ck)
    return read_late_files(wh, max_lag_days=2)


def stream_store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean lines into upserted store-day totals; the final table."""
    lines, wh, ck = _setup(spark, data_dir, "stream-store-day")
    store_day_totals(lines, wh, ck)
    return wh.read("stream_store_day_totals")
