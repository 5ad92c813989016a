"""Quality of each landing day's transaction lines, at every stage of cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import ratio
from tillroll.functions.dates import utc_date
from tillroll.functions.text import null_missing_values
from tillroll.sources.contracts import TRANSACTIONS_CONTRACT, DatasetContract, QualityPolicy

BASELINE_DAYS = 7


def landing_measures(raw: DataFrame, enriched: DataFrame, contract: DatasetContract = TRANSACTIONS_CONTRACT,
                     policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """``landing_day, check, column, observed, threshold, passed`` for every UTC day on which lines landed.

    Lines are combined per day before anything is joined.  A line repeats an earlier one when its id has an
    earlier first line; ids land first on one day, so a day's repeats are its lines less those first ids.
    """
    lines = null_missing_values(raw).withColumn("landing_day", utc_date(F.col("received_at")))
    columns = contract.required_columns
    landed = lines.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    new_ids = (lines.groupBy(contract.key).agg(F.min("landing_day").alias("landing_day"))
               .groupBy("landing_day").agg(F.count(F.lit(1)).alias("new_ids")))
    kept = (enriched.groupBy(utc_date(F.col("received_at")).alias("landing_day"))
            .agg(F.count(F.lit(1)).alias("kept"), F.count_if(F.col("department").isNull()).alias("unmatched")))
    days = landed.join(new_ids, "landing_day", "left").join(kept, "landing_day", "left").na.fill(0)
    total = F.col("lines")

    def check(name: str, column: str | None, observed: Column, threshold: float | None, at_least: bool = False) -> Column:
        limit = F.lit(threshold).cast("double")
        return F.struct(F.lit(name).alias("check"), F.lit(column).cast("string").alias("column"),
                        observed.cast("double").alias("observed"), limit.alias("threshold"),
                        (observed >= limit if at_least else observed <= limit).alias("passed"))

    return days.select("landing_day", F.inline(F.array(
        check("row_count", None, total, policy.min_row_count, at_least=True),
        *[check("null_ratio", c, ratio(F.col(f"null_{c}"), total), policy.max_null_pct) for c in columns],
        check("duplicate_ratio", contract.key, ratio(total - F.col("new_ids"), total), policy.max_duplicate_pct),
        check("dropped_ratio", None, ratio(total - F.col("kept"), total), None),
        check("unmatched_ratio", "department", ratio(F.col("unmatched"), F.col("kept")), None))))


def with_baseline(measures: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Add ``baseline``: the mean of what the same check observed on the ``days`` landing days before."""
    before = Window.partitionBy("check", "column").orderBy("landing_day").rowsBetween(-days, -1)
    return measures.withColumn("baseline", F.avg("observed").over(before))
