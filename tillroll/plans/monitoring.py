"""What was measured and known on each landing day, kept from run to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators import household_history, landing_quality
from tillroll.plans.tables import Tables
from tillroll.session import new_work_path
from tillroll.sinks.warehouse import Warehouse, list_dirs

HISTORY = "landing_quality"
SUMMARIES = "household_summaries"
_COLUMNS = ("landing_day", "check", "column", "observed", "threshold", "passed", "baseline")


def read_quality_history(warehouse: Warehouse) -> DataFrame:
    """All results kept so far."""
    stored = warehouse.spark.read.parquet(warehouse.path(HISTORY))
    return stored.withColumn("landing_day", F.col("landing_day").cast("date")).select(*_COLUMNS)


def record_landing_quality(raw: DataFrame, enriched: DataFrame, warehouse: Warehouse,
                           days: list[dt.date] | None = None) -> None:
    """Measure the given landing days, or all, and replace just their results in the history.

    Baselines come from the history for days that are not measured again.  Failed checks are rows; they
    stop nothing.
    """
    measures = landing_quality.landing_measures(raw, enriched)
    if days is not None:
        measures = measures.where(F.col("landing_day").isin(days))
        if list_dirs(warehouse.spark, warehouse.path(HISTORY)):
            kept = read_quality_history(warehouse).drop("baseline").where(~F.col("landing_day").isin(days))
            measures = kept.unionByName(measures)
    results = landing_quality.with_baseline(measures)
    if days is not None:
        results = results.where(F.col("landing_day").isin(days))
    warehouse.overwrite_partitions(HISTORY, results.repartition("landing_day"), "landing_day")


def landing_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks of every landing day beside their limits and the week before, as kept in the history."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_path(spark, "quality"))
    record_landing_quality(t.raw_transactions, t.transactions_clean, warehouse)
    return read_quality_history(warehouse)


def record_household_summaries(clean: DataFrame, warehouse: Warehouse, days: list[dt.date] | None = None) -> None:
    """Store the household summaries of the given landing days, or all, in place of those days' stored ones.

    A day's summaries depend only on lines landed by then, so recording it again changes nothing.
    """
    if days is not None:
        clean = clean.where(utc_date(F.col("received_at")) <= F.lit(max(days)))
    summaries = household_history.summaries_by_landing_day(clean)
    if days is not None:
        summaries = summaries.where(F.col("landing_day").isin(days))
    warehouse.overwrite_partitions(SUMMARIES, summaries.repartition("landing_day"), "landing_day")


def read_household_summaries(warehouse: Warehouse) -> DataFrame:
    """All stored summaries; each holds from its ``landing_day`` until the day before ``valid_to``.

    ``valid_to`` is worked out here, so a new day never touches stored rows.
    """
    following = F.lead("landing_day").over(Window.partitionBy("household_id").orderBy("landing_day"))
    stored = warehouse.spark.read.parquet(warehouse.path(SUMMARIES)).withColumn("landing_day", F.col("landing_day").cast("date"))
    return stored.select("household_id", "landing_day", following.alias("valid_to"), "total_trips", "total_spend",
                         "favorite_store", "first_visit", "last_visit")


def household_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's summary as known after every day on which lines of it landed."""
    warehouse = Warehouse(spark, new_work_path(spark, "summaries"))
    record_household_summaries(Tables(spark, data_dir).clean_transactions, warehouse)
    return read_household_summaries(warehouse)
