"""Core queries: extraction, cleaning, enrichment and the two rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import enrichment
from tillroll.plans.tables import Tables
from tillroll.sources import extract
from tillroll.sources.contracts import (HOUSEHOLDS_CONTRACT, PRODUCTS_CONTRACT,
                                        TRANSACTIONS_CONTRACT, QualityPolicy)


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines typed and gated against the transaction contract."""
    t = Tables(spark, data_dir)
    return extract.validated_extract(t.raw_transactions, TRANSACTIONS_CONTRACT, QualityPolicy())


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog typed and gated against the product contract."""
    t = Tables(spark, data_dir)
    return extract.validated_extract(t.raw_products, PRODUCTS_CONTRACT, QualityPolicy())


def extract_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster typed and gated against the household contract."""
    t = Tables(spark, data_dir)
    return extract.validated_extract(t.raw_households, HOUSEHOLDS_CONTRACT, QualityPolicy())


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction lines (first copy per id, keys, readable dates, floors, trimming)."""
    return Tables(spark, data_dir).clean_transactions


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: first row per exact product id with normalised labels."""
    return Tables(spark, data_dir).dim_products


def clean_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household dimension: first row per exact household id, tier normalised."""
    return Tables(spark, data_dir).clean_households


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched clean lines: product attributes, line total, weekday, weekend flag, basket key."""
    return Tables(spark, data_dir).transactions_clean


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket (household and day across stores)."""
    return Tables(spark, data_dir).baskets


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shopping household: trips, spend, favourite store, visits and roster attributes."""
    return Tables(spark, data_dir).household_summary


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the net line value after discount."""
    return enrichment.fact_transactions(Tables(spark, data_dir).transactions_clean)
