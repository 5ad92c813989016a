"""The lazily built tables of one data folder, shared by the queries.

``Tables(spark, data_dir)`` reads the three raw landing tables and exposes the
cleaned, enriched and rolled-up DataFrames built from them.  Nothing runs
until a query's result is acted on, except the row counts that size-check
dimension broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, enrichment, rollups
from tillroll.sources import tables as raw


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return raw.read_transactions(self.spark, self.data_dir)

    @cached_property
    def raw_products(self) -> DataFrame:
        return raw.read_products(self.spark, self.data_dir)

    @cached_property
    def raw_households(self) -> DataFrame:
        return raw.read_households(self.spark, self.data_dir)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw_transactions)

    @cached_property
    def dim_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def clean_households(self) -> DataFrame:
        return cleaning.clean_households(self.raw_households)

    @cached_property
    def transactions_clean(self) -> DataFrame:
        return enrichment.enrich_transactions(self.clean_transactions, self.dim_products)

    @cached_property
    def baskets(self) -> DataFrame:
        return rollups.basket_summary(self.transactions_clean)

    @cached_property
    def household_summary(self) -> DataFrame:
        return rollups.household_summary(self.baskets, self.clean_households)
