"""Whole jobs: the daily warehouse refresh, its resumable form, the star-schema job,
partitioned and incremental loads, upserts, schema conforming and CSV round trips.

Library functions take explicit folders; the (spark, data_dir) forms at the
end put their output under a fresh folder in the cluster's shared checkpoint
folder and return what was stored.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.errors import DataQualityError, SchemaValidationError
from tillroll.functions.dates import utc_date
from tillroll.functions.text import null_missing_values, strip_unicode
from tillroll.operators import cleaning, enrichment, households, rollups, sales
from tillroll.operators.ranking import global_row_number
from tillroll.plans.incremental import IncrementalRefresh
from tillroll.plans.tables import Tables
from tillroll.session import new_work_path, read_in_parts, shared_dir
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sinks.warehouse import Warehouse, list_dirs
from tillroll.sources import csv as csv_source
from tillroll.sources import extract
from tillroll.sources.contracts import (HOUSEHOLDS_CONTRACT, PRODUCTS_CONTRACT,
                                        TRANSACTIONS_CONTRACT, QualityPolicy)
from tillroll.sources.tables import TXN_ORDER

REFRESH_TABLES = ("transactions_clean", "baskets", "household_summary")
STAR_TABLES = ("fact_transactions", "dim_products", "household_weekly", "promo_lift")


@dataclass
class RunSummary:
    """Outcome of one job run: id, status, elapsed seconds, stored rows per table and, where the
    run enriches lines, how many of them got no department from the catalog."""

    run_id: str
    status: str
    elapsed_seconds: float
    rows: dict[str, int] = field(default_factory=dict)
    lines_without_department: int | None = None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(k, int(v)) for k, v in self.rows.items()],
                                     "table_name string, row_count bigint")


def _store_enriched(warehouse: Warehouse, enriched: DataFrame) -> tuple[int, int]:
    """Replace transactions_clean; its stored rows and how many of them have no department."""
    missing = Observation("lines_without_department")
    rows = warehouse.replace("transactions_clean", enriched.observe(
        missing, F.count_if(F.col("department").isNull()).alias("lines")))
    return rows, missing.get["lines"]


# Daily full refresh ----------------------------------------------------------

def refresh_warehouse(spark: SparkSession, raw_transactions: DataFrame, raw_products: DataFrame,
                      raw_households: DataFrame, warehouse: Warehouse,
                      policy: QualityPolicy = QualityPolicy()) -> RunSummary:
    """Extract and gate the three inputs, then replace transactions_clean, baskets and
    household_summary, verifying each stored count.

    Every gate runs before anything is written.  baskets are rolled up from
    the stored transactions_clean and household_summary from the stored
    baskets, so each stage is computed once and read back from storage.
    Tasks read a bounded number of lines, however many there are.
    """
    run_id, started = uuid.uuid4().hex, time.time()
    with read_in_parts(spark, raw_transactions.count()):
        txn = extract.validated_extract(raw_transactions, TRANSACTIONS_CONTRACT, policy)
        products = extract.validated_extract(raw_products, PRODUCTS_CONTRACT, policy)
        roster = extract.validated_extract(raw_households, HOUSEHOLDS_CONTRACT, policy)
        rows = {}
        enriched = enrichment.enrich_transactions(cleaning.clean_transactions(txn, in_place=True),
                                                  cleaning.clean_products(products))
        rows["transactions_clean"], unmatched = _store_enriched(warehouse, enriched)
        baskets = rollups.basket_summary(warehouse.read("transactions_clean"))
        rows["baskets"] = warehouse.replace("baskets", baskets)
        summary = rollups.household_summary(warehouse.read("baskets"),
                                            cleaning.clean_households(roster))
        rows["household_summary"] = warehouse.replace("household_summary", summary)
    return RunSummary(run_id, "SUCCESS", time.time() - started, rows, unmatched)


def table_stats(warehouse: Warehouse, names=REFRESH_TABLES) -> DataFrame:
    """Name, stored row count and column names (in stored order) of each table."""
    stats = [warehouse.stats(n) for n in names]
    return warehouse.spark.createDataFrame(
        [(s.table_name, s.row_count, s.columns) for s in stats],
        "table_name string, row_count bigint, columns array<string>")


def refresh_from_csv(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
                     policy: QualityPolicy = QualityPolicy(),
                     names: tuple[str, str, str] = ("transactions", "products", "households")
                     ) -> RunSummary:
    """The daily refresh from headed CSV files ``<raw_dir>/<name>.csv``.

    Source order is file order, recorded at the scan; it is dropped before
    the tables are stored.
    """
    run_id, started = uuid.uuid4().hex, time.time()
    contracts = {names[0]: TRANSACTIONS_CONTRACT, names[1]: PRODUCTS_CONTRACT,
                 names[2]: HOUSEHOLDS_CONTRACT}
    txn, products, roster = (extract.extract_dataset(spark, raw_dir, n, contracts, policy)
                             for n in names)
    order = (csv_source.ORDER_COLUMN,)
    enriched = enrichment.enrich_transactions(
        cleaning.clean_transactions(txn, order=order), cleaning.clean_products(products, order))
    rows = {}
    rows["transactions_clean"], unmatched = _store_enriched(
        warehouse, enriched.drop(csv_source.ORDER_COLUMN))
    baskets = rollups.basket_summary(enriched, order=order)
    rows["baskets"] = warehouse.replace("baskets", baskets)
    summary = rollups.household_summary(warehouse.read("baskets"),
                                        cleaning.clean_households(roster, order))
    rows["household_summary"] = warehouse.replace("household_summary", summary)
    return RunSummary(run_id, "SUCCESS", time.time() - started, rows, unmatched)


# Resumable refresh -----------------------------------------------------------

RESUME_STAGES = ("typed_transactions", "typed_products", "typed_households",
                 "clean_transactions", "dim_products", "clean_households",
                 "transactions_clean", "baskets", "household_summary")


FINISHED = "finished"  # stored last; its presence ends a run's claim on its stages


def _unfinished_run(state: Warehouse) -> Warehouse:
    """The stages of the latest run under ``state`` if it was stopped, else those of a new run."""
    runs = [int(d.removeprefix("run=")) for d in list_dirs(state.spark, state.root)
            if d.startswith("run=")]
    latest = max(runs, default=1)
    run = Warehouse(state.spark, f"{state.root}/run={latest}")
    return Warehouse(state.spark, f"{state.root}/run={latest + 1}") if run.exists(FINISHED) else run


class StopRequested(RuntimeError):
    """Raised when a resumable run is asked to stop after a given stage."""


def refresh_warehouse_resumable(spark: SparkSession, raw_transactions: DataFrame,
                                raw_products: DataFrame, raw_households: DataFrame,
                                warehouse: Warehouse, state: Warehouse,
                                policy: QualityPolicy = QualityPolicy(),
                                stop_after: str | None = None) -> RunSummary:
    """The daily refresh with each completed stage kept in ``state``.

    A stage whose output is complete in ``state`` is read, not recomputed, so
    a run started again after a stop resumes at the first unfinished stage.
    Once a run has finished, the next one starts afresh from its own inputs.
    Stage outputs keep the source-order columns, so first-copy and first-value
    rules give the same rows as an uninterrupted run.  ``stop_after`` ends the
    run after the named stage (to stage work ahead of the load window).
    """
    run_id, started = uuid.uuid4().hex, time.time()
    state = _unfinished_run(state)

    def stage(name: str, build):
        if not state.exists(name):
            state.replace(name, build())
        if stop_after == name:
            raise StopRequested(f"stopped after stage {name}")
        return state.read(name)

    if not state.exists("typed_households"):
        # Gates for all three inputs run before any stage or table is written.
        for raw, contract in ((raw_transactions, TRANSACTIONS_CONTRACT),
                              (raw_products, PRODUCTS_CONTRACT),
                              (raw_households, HOUSEHOLDS_CONTRACT)):
            extract.validated_extract(raw, contract, policy)
    t = stage("typed_transactions", lambda: extract.typed(raw_transactions, TRANSACTIONS_CONTRACT))
    p = stage("typed_products", lambda: extract.typed(raw_products, PRODUCTS_CONTRACT))
    h = stage("typed_households", lambda: extract.typed(raw_households, HOUSEHOLDS_CONTRACT))
    ct = stage("clean_transactions", lambda: cleaning.clean_transactions(t, in_place=True))
    dp = stage("dim_products", lambda: cleaning.clean_products(p))
    ch = stage("clean_households", lambda: cleaning.clean_households(h))
    tc = stage("transactions_clean", lambda: enrichment.enrich_transactions(ct, dp))
    with read_in_parts(spark, tc.count()):
        b = stage("baskets", lambda: rollups.basket_summary(tc))
    hs = stage("household_summary", lambda: rollups.household_summary(b, ch))
    rows = {name: warehouse.replace(name, df)
            for name, df in (("transactions_clean", tc), ("baskets", b),
                             ("household_summary", hs))}
    summary = RunSummary(run_id, "SUCCESS", time.time() - started, rows)
    state.replace(FINISHED, summary.as_frame(spark))
    return summary


# Star-schema job -------------------------------------------------------------

def refresh_star_schema(spark: SparkSession, raw_transactions: DataFrame,
                        raw_products: DataFrame, raw_households: DataFrame,
                        warehouse: Warehouse, policy: QualityPolicy = QualityPolicy(),
                        promo_threshold: float = 0.0) -> RunSummary:
    """Quality-check the inputs, then replace fact_transactions, dim_products,
    household_weekly and promo_lift, in that order.

    Every table is a full replace, so a rerun after a failure part way
    through leaves the same four tables.
    """
    run_id, started = uuid.uuid4().hex, time.time()
    parts = [extract.quality_report(raw_transactions, TRANSACTIONS_CONTRACT, policy),
             extract.quality_report(raw_products, PRODUCTS_CONTRACT, policy),
             extract.quality_report(raw_households, HOUSEHOLDS_CONTRACT, policy)]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['dataset']}.{r['check']}({r['column']})" for r in failed)
        raise DataQualityError(f"quality checks failed: {names}")
    txn = extract.typed(raw_transactions, TRANSACTIONS_CONTRACT)
    dim = cleaning.clean_products(extract.typed(raw_products, PRODUCTS_CONTRACT))
    rows = {}
    # Three of the tables read the enriched lines, so these are computed and stored once.
    work = Warehouse(spark, new_work_path(spark, "star-lines"))
    work.replace("enriched", enrichment.enrich_transactions(cleaning.clean_transactions(txn, in_place=True), dim))
    enriched = work.read("enriched")
    rows["fact_transactions"] = warehouse.replace("fact_transactions",
                                                  enrichment.fact_transactions(enriched))
    rows["dim_products"] = warehouse.replace("dim_products", dim)
    rows["household_weekly"] = warehouse.replace("household_weekly",
                                                 households.household_weekly(enriched))
    rows["promo_lift"] = warehouse.replace("promo_lift",
                                           sales.promo_lift(enriched, promo_threshold))
    ordered = {k: rows[k] for k in STAR_TABLES}
    return RunSummary(run_id, "SUCCESS", time.time() - started, ordered)


# Partitioned fact load -------------------------------------------------------

def load_fact_partitions(fact: DataFrame, warehouse: Warehouse,
                         months: list[dt.date] | None = None,
                         name: str = "fact_transactions") -> int:
    """Store fact rows partitioned by txn_month; replace only the given months.

    With ``months`` None every month present is replaced.  A given month that no longer has rows is
    emptied.  Returns rows written.
    """
    df = fact.withColumn("txn_month", F.trunc("transaction_date", "month"))
    if months is not None:
        df = df.where(F.col("txn_month").isin([F.lit(m) for m in months]))
    return warehouse.overwrite_partitions(name, df, "txn_month", months)


def read_fact_partitions(warehouse: Warehouse, name: str = "fact_transactions") -> DataFrame:
    """The month-partitioned fact table read back with txn_month as a date."""
    df = (warehouse.spark.read.option("basePath", warehouse.path(name))
          .parquet(warehouse.path(name)))
    return df.withColumn("txn_month", F.col("txn_month").cast("date"))


# Conforming to the warehouse input schema ------------------------------------

WAREHOUSE_INPUT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("household_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sales_amount", T.DoubleType()),
])


def conform(df: DataFrame, schema: T.StructType = WAREHOUSE_INPUT_SCHEMA) -> DataFrame:
    """Exactly the target columns, in order and type; fails naming every missing column."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaValidationError(f"Missing target columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Upserts ---------------------------------------------------------------------

def upsert_by_arrival_day(raw: DataFrame, warehouse: Warehouse, name: str = "transactions",
                          order: tuple[str, ...] = TXN_ORDER) -> KeyedTable:
    """Merge landed lines into a table keyed by trimmed transaction_id, one UTC
    arrival day per batch in time order; the latest line in source order wins.

    The landed lines are first laid out by arrival day, each day with the latest line per id only, so a batch
    reads its own day and adds it as it is.
    """
    keyed = null_missing_values(raw).withColumn("transaction_id",
                                                strip_unicode(F.col("transaction_id")))
    landing = warehouse.path(f"{name}_landing_by_day")
    table = KeyedTable(warehouse, name, keyed.schema, "transaction_id", order)
    by_day = keyed.where(F.col("transaction_id").isNotNull()).withColumn("_day", utc_date(F.col("received_at")))
    # Ranges keep a day's lines together and split a large day by file.
    (table.latest_in_place(by_day, "_day").repartitionByRange("_day", "file_name")
     .write.mode("overwrite").partitionBy("_day").parquet(landing))
    for folder in sorted(d for d in list_dirs(warehouse.spark, landing) if d.startswith("_day=")):
        day = warehouse.spark.read.schema(keyed.schema).parquet(f"{landing}/{folder}")
        table.merge(folder.removeprefix("_day="), day, unique=True)
    table.compact(in_place=True)
    return table


# Incremental file load -------------------------------------------------------

class FileLoadLedger:
    """Exactly-once loading of landing files into an append-only target.

    Each run writes the lines of files not yet recorded into its own load
    folder, then records those files with the run's load id.  Readers see
    only load folders recorded in the ledger, so a run stopped between the
    two steps leaves nothing visible and its files are loaded again by the
    next run.
    """

    def __init__(self, warehouse: Warehouse, target: str = "txn_landed",
                 ledger: str = "loaded_files"):
        self.wh = warehouse
        self.target = target
        self.ledger = ledger

    def loaded_files(self) -> DataFrame | None:
        if not self.wh.exists(self.ledger):
            return None
        return self.wh.read(self.ledger)

    def run(self, landing: DataFrame, available_until=None, stop_before_record=False) -> int:
        """Load every available file not loaded before; return the number of files loaded.

        A file is available once its earliest line has landed (received_at at
        or before ``available_until``, or always when None).
        """
        received = F.unix_micros("received_at")
        files = landing.groupBy("file_name").agg(F.min("received_at").alias("first_received"),
                                                 F.min(received).alias("first"), F.max(received).alias("last"))
        if available_until is not None:
            files = files.where(F.col("first_received") <= F.lit(available_until))
        done = self.loaded_files()
        if done is not None:
            files = files.join(done.select("file_name"), "file_name", "left_anti")
        shared_dir(self.wh.spark)
        files = files.checkpoint()
        n, first, last = files.agg(F.count(F.lit(1)), F.min("first"), F.max("last")).first()
        if not n and done is not None:
            return 0
        # The span reaches the scan, which skips everything that landed before or after the new files.
        span = F.col("received_at").between(F.timestamp_micros(F.lit(first).cast("bigint")),
                                            F.timestamp_micros(F.lit(last).cast("bigint")))
        load_id = uuid.uuid4().hex
        new_lines = (landing.where(span | F.col("received_at").isNull())
                     .join(files.select("file_name"), "file_name", "left_semi")
                     .select(*landing.columns).dropDuplicates(["file_name", "line_no"]))
        new_lines.withColumn("_load", F.lit(load_id)).write.mode("append") \
            .partitionBy("_load").parquet(self.wh.path(self.target))
        if stop_before_record:
            return 0
        if n:
            (files.select("file_name", F.lit(load_id).alias("load_id"))
             .write.mode("append").parquet(self.wh.path(self.ledger)))
        return n

    def read(self) -> DataFrame:
        """Lines of recorded loads only, without the load id."""
        spark = self.wh.spark
        done = self.loaded_files()
        lines = spark.read.parquet(self.wh.path(self.target))
        columns = [c for c in lines.columns if c != "_load"]
        if done is None:
            return lines.where(F.lit(False)).select(*columns)
        # One id per completed run: a small, bounded table.
        ids = done.select(F.col("load_id").alias("_load")).distinct()
        return lines.join(F.broadcast(ids), "_load", "left_semi").select(*columns)


# (spark, data_dir) forms -------------------------------------------------------

def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily full refresh into a fresh warehouse; stored rows per table."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "warehouse"))
    summary = refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    return summary.as_frame(spark)


def table_stats_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh, then read each stored table back: name, rows and columns."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "warehouse"))
    refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    return table_stats(wh)


def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable refresh, stopping once after the baskets stage and resuming."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "warehouse"))
    state = Warehouse(spark, new_work_path(spark, "refresh-state"))
    args = (spark, t.raw_transactions, t.raw_products, t.raw_households, wh, state)
    try:
        refresh_warehouse_resumable(*args, stop_after="baskets")
    except StopRequested:
        pass
    return refresh_warehouse_resumable(*args).as_frame(spark)


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star-schema job into a fresh warehouse; stored rows per table."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "star"))
    summary = refresh_star_schema(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    return summary.as_frame(spark)


def partitioned_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full month-partitioned load of fact_transactions, read back from storage."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "facts"))
    load_fact_partitions(enrichment.fact_transactions(t.transactions_clean), wh)
    return read_fact_partitions(wh)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines conformed to the warehouse input schema."""
    return conform(Tables(spark, data_dir).raw_transactions)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-batch upsert of all landed lines; the stored table read back."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "upsert"))
    return upsert_by_arrival_day(t.raw_transactions, wh).read()


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly incremental runs over the landing area until every file is loaded."""
    t = Tables(spark, data_dir)
    landing = t.raw_transactions
    wh = Warehouse(spark, new_work_path(spark, "file-load"))
    loader = FileLoadLedger(wh)
    bounds = landing.agg(F.min("received_at"), F.max("received_at")).first()
    cut = bounds[0]
    while cut <= bounds[1]:
        cut = cut + dt.timedelta(days=7)
        loader.run(landing, available_until=min(cut, bounds[1]))
    return loader.read()


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines' text columns and source position as CSV, read them back."""
    raw = Tables(spark, data_dir).raw_transactions
    text_cols = ["transaction_id", "household_id", "product_id", "store_id", "transaction_date",
                 "order_id", "file_name"]
    ranked = global_row_number(raw, [F.col(c) for c in TXN_ORDER], "_ord")
    path = new_work_path(spark, "csv")
    csv_source.write_csv(ranked.select(F.col("_ord").cast("bigint"), *text_cols), path)
    back = csv_source.read_csv_text(spark, path)
    return back.select(F.col("_ord").cast("bigint").alias("_ord"), *text_cols)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as headed CSV, then infer each column's type from its values."""
    raw = Tables(spark, data_dir).raw_transactions
    path = new_work_path(spark, "csv-infer")
    csv_source.write_csv(raw, path)
    text = (spark.read.options(**csv_source.CSV_OPTIONS).option("multiLine", "true").csv(path))
    return csv_source.infer_column_types(text)


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every arrival day into a fresh warehouse, one run per day; rows per table."""
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_work_path(spark, "incremental"))
    rows = IncrementalRefresh(spark, wh, t.dim_products, t.clean_households).run(
        t.raw_transactions)
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")
