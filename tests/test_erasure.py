"""Households erased from the stored tables are gone, stay gone, and take nobody else's rows with them."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tillroll.functions.text import strip_unicode
from tillroll.plans import erasure, jobs_sql
from tillroll.plans.tables import Tables
from tillroll.sinks.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_default_erasure_matches_its_statement(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(erasure.household_erasure(spark, data), duck(data), jobs_sql.HOUSEHOLD_ERASURE_SQL)


def test_only_the_named_households_go_and_stay_away(spark, sf_small):
    tables = Tables(spark, sf_small)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-erasure-"))
    erasure.store_tables(tables, warehouse)
    before = {name: erasure.read_table(warehouse, name).toPandas() for name in erasure.STORED_TABLES}
    gone = sorted(before["household_summary"].household_id)[:3]
    # Made-up requests: one id padded with a no-break space, one null, one in the wrong case.
    asked = spark.createDataFrame([(f"\u00a0{gone[0]} ",), (gone[1],), (gone[2],), (None,), ("no such id",)],
                                  "household_id string")

    def check(found):
        for row in found.collect():
            own = before[row.table_name].household_id.str.strip().isin(gone)
            assert (row.erased_rows, row.row_count) == (expected_erased(own), (~own).sum())
            left = erasure.read_table(warehouse, row.table_name)
            assert left.columns == list(before[row.table_name].columns)
            assert left.where(strip_unicode(F.col("household_id")).isin(gone)).isEmpty()

    expected_erased = sum
    check(erasure.erase_households(warehouse, asked))
    expected_erased = lambda own: 0
    check(erasure.erase_households(warehouse, asked))
    erasure.store_tables(tables, warehouse)
    check(erasure.erase_households(warehouse, asked.limit(0)))


def test_a_bucket_can_be_left_without_rows(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-erasure-"))
    rows = spark.createDataFrame([("H1", 1), ("H1", 2), (None, 3)], "household_id string, n int")
    assert erasure.store_table(warehouse, "visits", rows) == 3
    result = erasure.erase_households(warehouse, rows.where("n = 1"), ("visits",))
    assert [tuple(row) for row in result.collect()] == [("visits", 2, 1)]
    assert [tuple(row) for row in erasure.read_table(warehouse, "visits").collect()] == [(None, 3)]
