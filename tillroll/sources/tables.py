"""Raw landing tables and their source order.

The three raw datasets land as Parquet tables named ``txn_lines``,
``product_catalog`` and ``household_roster`` inside one folder.  Spark has no
row order, so "first" always means first by an explicit source-order key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSACTIONS = "txn_lines"
PRODUCTS = "product_catalog"
HOUSEHOLDS = "household_roster"

# Source order of each raw dataset: transaction lines by arrival, then file and
# line; the catalog and roster by line number in their delivery.
TXN_ORDER: tuple[str, ...] = ("received_at", "file_name", "line_no")
CATALOG_ORDER: tuple[str, ...] = ("line_no",)
ROSTER_ORDER: tuple[str, ...] = ("line_no",)


def order_key(columns: tuple[str, ...]) -> Column:
    """A single comparable value for a source-order column list."""
    if len(columns) == 1:
        return F.col(columns[0])
    return F.struct(*[F.col(c) for c in columns])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw landing table ``<data_dir>/<name>.parquet``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.parquet(path)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, TRANSACTIONS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, PRODUCTS)


def read_households(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, HOUSEHOLDS)
