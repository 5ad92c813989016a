"""Approximate aggregates and reproducible sampling for exploratory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start

_UNIT = float(1 << 53)


def approx_distinct_households(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shopping households per store and week."""
    return (enriched.where(F.col("store_id").isNotNull())
            .groupBy("store_id", week_start(F.col("transaction_date")).alias("week_start"))
            .agg(F.approx_count_distinct("household_id", rsd).alias("households_est")))


def approx_basket_spend_quantiles(baskets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket spend per store.

    Each group keeps a bounded quantile summary (rank error n / accuracy).
    """
    q = F.percentile_approx("total_spend", [0.5, 0.9, 0.99], accuracy)
    return (baskets.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
            .select("store_id", "baskets", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products(enriched: DataFrame, top_n: int = 100) -> DataFrame:
    """The products on the most lines, with their line counts.

    Counts per product are combined map-side and the top is taken per
    partition before a final merge, so the count is exact at no extra cost.
    """
    counts = enriched.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    return counts.orderBy(F.col("lines_est").desc(), F.col("product_id")).limit(top_n)


def sample_mask(seed: int, fraction: float, *key_cols: str):
    """True for a seeded pseudo-random ``fraction`` of rows, decided by their key alone.

    The decision hashes the seed with the row's key, so it is independent of
    partitioning and task retries: the same seed always keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)) < F.lit(fraction)


def stratified_line_sample(enriched: DataFrame, fraction: float = 0.01, seed: int = 42,
                           by: str = "store_id") -> DataFrame:
    """Each line kept independently with probability ``fraction``; every store (and the null
    store) is sampled at the same rate, so strata keep their proportions."""
    cols = ["file_name", "line_no", "transaction_id", "household_id", "product_id", "store_id",
            "transaction_date", "quantity", "sales_amount", "basket_id"]
    return enriched.where(sample_mask(seed, fraction, "file_name", "line_no")).select(*cols)
