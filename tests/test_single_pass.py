"""Queries that need the cleaned lines for several things clean them once, and move only what they need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll import session
from tillroll.operators import cleaning
from tillroll.plans.tables import Tables
from tillroll.sources import csv

LINES = ("transaction_id string, household_id string, product_id string, store_id string, transaction_date string, "
         "quantity bigint, sales_amount double, order_id string, discount double, received_at timestamp, "
         "file_name string, line_no bigint")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with 60 made-up lines, 15 receipts of 5 households, and their catalog and roster."""
    path = tmp_path_factory.mktemp("tables")
    start = dt.datetime(2025, 1, 1, 12)
    lines = [(f"T{i}", f"H{i // 4 % 5}", f"P{i % 7}", "S1", str((start + dt.timedelta(days=i // 4 * 3)).date()), 1, 2.0,
              f"O{i // 4}", None, start + dt.timedelta(days=i // 4 * 3), "f", i) for i in range(60)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{path}/txn_lines.parquet")
    spark.createDataFrame([(f"P{i}", "n", "D", "C", "s", "B", 2.0, i) for i in range(7)],
                          "product_id string, product_name string, department string, category string, subcategory string, "
                          "brand string, unit_price double, line_no bigint").write.parquet(f"{path}/product_catalog.parquet")
    spark.createDataFrame([(f"H{i}", "GOLD", 2, "12345", i) for i in range(5)],
                          "household_id string, loyalty_tier string, household_size bigint, zip_code string, line_no bigint"
                          ).write.parquet(f"{path}/household_roster.parquet")
    return str(path)


def _moved(rows):
    """Columns that lines carry when they are compared with their copies."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    return node.children().head().output().mkString(" ")


def test_cleaning_moves_only_needed_columns(spark, tables):
    clean = cleaning.clean_transactions(Tables(spark, tables).raw_transactions)
    moved = _moved(clean.groupBy("store_id", "transaction_date").count())
    assert "store_id" in moved and "household_id" not in moved and "product_id" not in moved


def test_csv_files_have_bounded_length(spark, tmp_path):
    path = str(tmp_path / "out")
    csv.write_csv(spark.range(10).coalesce(1), path, rows_per_file=4)
    per_file = csv.read_csv_text(spark, path).groupBy(F.input_file_name()).count().collect()
    assert sorted(row["count"] for row in per_file) == [2, 4, 4]


@pytest.mark.parametrize("most", [0, 10])
def test_cleaning_in_place_gives_the_same_lines(spark, monkeypatch, most):
    monkeypatch.setattr(session, "MAX_REPEATED_KEYS", most)  # with 0, all lines are compared
    day = dt.datetime(2025, 1, 2)
    # Made-up lines: T1 comes three times, first without a household; two have no id; T3 has no date.
    ids = [("T1", None), ("T1", "H1"), ("T1", "H2"), ("T2", "H1"), (" T2", "H1"), ("NA", "H1"), (None, "H1"), ("T3", "H3"),
           ("T4", "H4"), ("T4", "H5")]
    raw = spark.createDataFrame([(t, h, "P1", "S1", "never" if t == "T3" else "2025-01-01", 1, 2.0, "O", None, day, "f", i)
                                 for i, (t, h) in enumerate(ids)], LINES)
    lines = lambda rows: sorted((row.asDict() for row in rows.collect()), key=lambda row: row["line_no"])
    assert [row["line_no"] for row in lines(cleaning.clean_transactions(raw, in_place=True))] == [3, 4, 8]
    assert lines(cleaning.clean_transactions(raw, in_place=True)) == lines(cleaning.clean_transactions(raw))
    assert lines(cleaning.rejected_lines(raw, in_place=True)) == lines(cleaning.rejected_lines(raw))
    assert len(lines(cleaning.rejected_lines(raw, in_place=True))) == 7
