"""Erasing households from stored tables, and keeping them out when the tables are stored again.

The tables lie in buckets of households, so an erasure rewrites only the buckets that hold rows of the erased
households.  Erased households are remembered by a digest of their id, never by the id itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import LoadVerificationError
from tillroll.functions.text import strip_unicode
from tillroll.operators import cleaning, enrichment, households, rollups
from tillroll.plans.tables import Tables
from tillroll.session import join_dimension, new_work_path, read_in_parts
from tillroll.sinks.warehouse import Warehouse

STORED_TABLES = ("transactions_clean", "baskets", "household_summary", "rejected_lines")
ERASED = "erased_households"
BUCKET = "household_bucket"
BUCKETS = 16
_DIGEST = "household_digest"


def _with_digest(rows: DataFrame) -> DataFrame:
    """Add the digest that names a row's household: null for a null id, case kept, outer white space not."""
    return rows.withColumn(_DIGEST, F.sha2(strip_unicode(F.col("household_id")), 256))


def _split(rows: DataFrame, erased: DataFrame, how: str) -> DataFrame:
    """Rows of erased households (``left_semi``) or all others (``left_anti``)."""
    return join_dimension(_with_digest(rows), erased, _DIGEST, how).drop(_DIGEST)


def _erased(warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(ERASED):
        return warehouse.spark.createDataFrame([], f"{_DIGEST} string")
    return warehouse.read(ERASED).distinct()


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.read(name).drop(BUCKET)


def _bucket(buckets: int) -> Column:
    """A row's bucket; rows without a household have one of their own."""
    return F.coalesce(F.pmod(F.crc32(strip_unicode(F.col("household_id"))), F.lit(buckets)).cast("int"), F.lit(-1))


def _by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows moved together by bucket.  Rebalancing splits the bucket of a household with very many rows over several tasks."""
    return rows.withColumn(BUCKET, _bucket(buckets)).hint("rebalance", BUCKET)


def store_table(warehouse: Warehouse, name: str, rows: DataFrame, buckets: int = BUCKETS) -> int:
    """Replace a table, leaving out households that were ever erased; return the stored row count.

    More buckets make the erasure of a few households from a large table cheaper.  Rows that have their bucket
    already are not moved again.
    """
    kept = _split(rows, _erased(warehouse), "left_anti")
    return warehouse.replace(name, kept if BUCKET in rows.columns else _by_bucket(kept, buckets), [BUCKET])


def store_tables(tables: Tables, warehouse: Warehouse, buckets: int = BUCKETS) -> None:
    """Store enriched lines, baskets, household summaries and rejected lines, each from the one before."""
    # Lines move to their buckets before product attributes make them wider.
    clean = _by_bucket(cleaning.clean_transactions(tables.raw_transactions, in_place=True), buckets)
    lines = store_table(warehouse, "transactions_clean", enrichment.enrich_transactions(clean, tables.dim_products), buckets)
    with read_in_parts(warehouse.spark, lines):
        store_table(warehouse, "baskets", rollups.basket_summary(read_table(warehouse, "transactions_clean")), buckets)
    store_table(warehouse, "household_summary",
                rollups.household_summary(read_table(warehouse, "baskets"), tables.clean_households), buckets)
    store_table(warehouse, "rejected_lines", cleaning.rejected_lines(tables.raw_transactions, in_place=True), buckets)


def erase_households(warehouse: Warehouse, household_ids: DataFrame,
                     names: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """Erase the households in column ``household_id`` from the stored tables.

    Returns ``table_name, erased_rows, row_count`` per table, where ``row_count`` is what is left in storage.
    The households are recorded first, and every erasure covers all recorded ones, so one that was stopped is
    finished by the next.  If it stopped while a bucket's files were being exchanged, store the tables again.
    """
    asked = _with_digest(household_ids).select(_DIGEST).where(F.col(_DIGEST).isNotNull()).distinct()
    warehouse.append(ERASED, asked.join(_erased(warehouse), _DIGEST, "left_anti"))
    erased = _erased(warehouse)
    results = []
    for name in names:
        stored = warehouse.read(name)
        found = {row[BUCKET]: row["count"]
                 for row in _split(stored, erased, "left_semi").groupBy(BUCKET).count().collect()}
        if found:
            kept = _split(stored.where(F.col(BUCKET).isin(*found)), erased, "left_anti")
            # Stored files hold one bucket each, so their rows are written back without moving.
            warehouse.overwrite_partitions(name, kept, BUCKET, list(found))
        left = warehouse.read(name)
        if not _split(left, erased, "left_semi").isEmpty():
            raise LoadVerificationError(f"{name}: rows of erased households are left")
        results.append((name, sum(found.values()), left.count()))
    return warehouse.spark.createDataFrame(results, "table_name string, erased_rows bigint, row_count bigint")


def household_erasure(spark: SparkSession, data_dir: str, household_ids: DataFrame | None = None,
                      lapse_days: int = 90) -> DataFrame:
    """Store the four tables, then erase the given households, or those without a trip for ``lapse_days``."""
    warehouse = Warehouse(spark, new_work_path(spark, "erasure"))
    store_tables(Tables(spark, data_dir), warehouse)
    if household_ids is None:
        last_day = households.latest_date(read_table(warehouse, "baskets"))
        household_ids = households.lapsed_households(read_table(warehouse, "household_summary"), last_day, lapse_days)
    return erase_households(warehouse, household_ids)
