"""Return matching, restatements, promotions, prices and monitoring on lines made up for the tests, worked out by hand."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, cleaning, enrichment, gaps, promotions, returns, sales
from tillroll.plans import monitoring
from tillroll.sinks.warehouse import Warehouse

LINE = ("transaction_id string, household_id string, product_id string, store_id string, transaction_date string, quantity long, "
        "sales_amount double, order_id string, discount double, received_at timestamp, file_name string, line_no long")
JAN = lambda day: dt.date(2025, 1, day)


def landed(spark, rows):
    """Rows of (id, household, product, day of January, quantity, amount, discount), landing a day later in this order."""
    return spark.createDataFrame(
        [(key, household, product, "S1", f"2025-01-{day:02}", quantity, amount, None, discount,
          dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, seconds=n), "f", n)
         for n, (key, household, product, day, quantity, amount, discount) in enumerate(rows)], LINE)


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_returns_find_the_latest_purchase_up_to_their_day(spark):
    raw = landed(spark, [("A", "H", "P", 2, 1, 1.0, None), ("B", "H", "P", 4, 1, 1.0, None), ("C", "H", "P", 4, 2, 2.0, None),
                         ("D", "H", "P", 4, -1, -1.0, None), ("E", "H", "P", 3, -2, -2.0, None), ("F", "H", "P", 1, -1, -1.0, None),
                         ("G", "H", "Q", 5, -1, -1.0, None), ("I", "J", "P", 5, -3, -3.0, None), ("K", "H", "P", 6, 0, 0.0, None),
                         ("L", "H", "P", 7, -1, -1.0, None), ("M", "H", "P", 7, -4, -1.0, None)])
    found = returns.return_matches(cleaning.clean_transactions(raw, floor_negatives=False))
    by_line = {row.line_no: (row.units_returned, row.purchase_transaction_id, row.purchase_date, row.days_since_purchase)
               for row in found.collect()}
    none = (None, None, None)
    assert by_line == {3: (1, "C", JAN(4), 0), 4: (2, "A", JAN(2), 1), 5: (1, *none), 6: (1, *none), 7: (3, *none),
                       9: (1, "C", JAN(4), 3), 10: (4, "C", JAN(4), 3)}


def test_restated_sales_take_the_last_copy(spark):
    raw = landed(spark, [("A", "H", "P", 2, 1, 5.0, None), ("B", "H", "P", 2, 2, 4.0, None), ("C", "H", "P", 2, 1, 1.0, None),
                         ("A", "H", "P", 2, 3, 6.0, None), ("B", "H", "P", 3, 2, 4.0, None), ("C", None, "P", 2, 1, 1.0, None)])
    assert rows_of(sales.sales_restatement(raw)) == [("S1", JAN(2), 4, 3, 10.0, 6.0), ("S1", JAN(3), 0, 2, 0.0, 4.0)]
    once = sales.sales_restatement(raw.where("line_no < 3").unionByName(raw.where("line_no < 3")))
    assert rows_of(once) == [("S1", JAN(2), 4, 4, 10.0, 10.0)]


def test_promotions_end_with_a_week_without_them(spark):
    # Weeks start on the 6th, 13th, 20th and 27th.
    raw = landed(spark, [("A", "H", "P", 7, 1, 1.0, None), ("B", "H", "P", 14, 2, 1.0, 0.5), ("C", "H", "P", 15, 3, 1.0, None),
                         ("D", "H", "P", 21, 4, 1.0, 0.1), ("E", "H", "P", 28, 5, 1.0, 0.0), ("F", "H", "Q", 7, 6, 1.0, 0.2),
                         ("G", "H", "Q", 21, 7, 1.0, 0.2), ("I", "H", "Q", 28, 8, 1.0, 0.2)])
    found = promotions.promo_events(cleaning.clean_transactions(raw))
    assert rows_of(found) == [("P", JAN(13), 2, 9, 1, 5), ("Q", JAN(20), 2, 15, 0, None), ("Q", JAN(6), 1, 6, None, 0)]


def test_elasticity_is_the_slope_whatever_the_currency(spark):
    # Units halve whenever the price doubles: elasticity -1.
    rows = [("A", "H", "P", 7, 8, 8.0, None), ("B", "H", "P", 14, 4, 8.0, None), ("C", "H", "P", 21, 2, 8.0, None),
            ("D", "H", "Q", 7, 8, 8.0, None), ("E", "H", "Q", 14, 4, 4.0, None), ("F", "H", "Q", 21, 2, 2.0, None),
            ("G", "H", "R", 7, 1, 1.0, None), ("I", "H", "R", 14, 1, None, None), ("J", "H", "R", 14, -1, -1.0, None)]
    for factor in (1, 37.5):
        raw = landed(spark, [(*row[:5], row[5] and row[5] * factor, None) for row in rows])
        found = {row.product_id: row for row in promotions.price_elasticity(cleaning.clean_transactions(raw)).collect()}
        assert math.isclose(found["P"].elasticity, -1) and found["P"].min_price == factor
        assert (found["Q"].weeks, found["Q"].elasticity, found["R"].weeks, found["R"].elasticity) == (3, None, 1, None)


def test_measuring_a_day_again_replaces_only_that_day(spark):
    raw = landed(spark, [(f"T{n}", "H", "P", 1 + n % 5, 1, 1.0, None) for n in range(60)])
    products = spark.createDataFrame([("P", "DAIRY", "MILK", "B", 1.0)],
                                     "product_id string, department string, category string, brand string, unit_price double")
    enriched = lambda lines: enrichment.enrich_transactions(cleaning.clean_transactions(lines), products)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-quality-"))
    monitoring.record_landing_quality(raw, enriched(raw), warehouse)
    counts = lambda: {row.landing_day: (row.observed, row.baseline) for row in
                      monitoring.read_quality_history(warehouse).where(F.col("check") == "row_count").collect()}
    assert counts() == {JAN(2): (12, None), **{JAN(day): (12, 12) for day in (3, 4, 5, 6)}}
    # Half of two days' lines are gone when they are measured again.
    fewer = raw.where("line_no % 5 not in (1, 3) or line_no < 30")
    monitoring.record_landing_quality(fewer, enriched(fewer), warehouse, [JAN(3), JAN(5)])
    assert counts() == {JAN(2): (12, None), JAN(3): (6, 12), JAN(4): (12, 12), JAN(5): (6, 10), JAN(6): (12, 12)}


def store_lines(spark, rows):
    """Clean lines of (store, product, day, units), one for each row."""
    return spark.createDataFrame(rows, "store_id string, product_id string, transaction_date date, quantity long")


def test_missing_days_are_reported_until_nothing_is_usual(spark):
    monday = lambda week: dt.date(2025, 1, 6) + dt.timedelta(weeks=week)
    rows = [("S", "P", monday(week), 1) for week in range(7) for _ in range(4)] + [("S", "P", monday(7), 1)]
    rows += [("NEW", "P", monday(week), 1) for week in (8, 9, 10)] + [(None, "P", monday(14), 1)]
    # Of the seven weeks before, fewer and fewer have four lines: their median is 4 up to week 10, 1 in week 11, then 0.
    assert {tuple(row) for row in gaps.missing_store_days(store_lines(spark, rows)).collect()} == {
        ("S", monday(7), 1, 4), ("S", monday(8), 0, 4), ("S", monday(9), 0, 4), ("S", monday(10), 0, 4), ("S", monday(11), 0, 1)}


def test_shelf_gaps_count_only_days_on_which_the_store_sold_something(spark):
    rows = [("S", "MILK", JAN(day), 1) for day in (1, 2, 3, 4, 6, 7, 8, 9, 10)] + [("S", "TEA", JAN(2), 30), ("S", "TEA", JAN(6), 6)]
    rows += [("S", "TEA", JAN(3), 0), (None, "TEA", JAN(5), 9), ("T", "TEA", JAN(5), 9)]
    # TEA is on sale on eight open days from the 2nd; the 5th is no open day of store S.
    assert rows_of(gaps.shelf_gaps(store_lines(spark, rows))) == [
        ("S", "TEA", JAN(3), JAN(4), 2, 9.0), ("S", "TEA", JAN(7), JAN(10), 4, 18.0)]


def test_promotions_are_weighed_against_the_rest_of_the_category(spark):
    rows = [("A", JAN(7), 9, 0.5), ("A", JAN(14), 2, None), ("B", JAN(7), 1, None), ("B", JAN(21), 5, None), ("C", JAN(8), 4, 0.1)]
    lines = spark.createDataFrame([("TEA" if product != "C" else "SALT", product, *row) for product, *row in rows],
                                  "category string, product_id string, transaction_date date, quantity long, discount double")
    assert rows_of(promotions.promo_category_effect(lines)) == [
        ("A", "TEA", 1, 2, 9.0, 1.0, 1.0, 2.5), ("C", "SALT", 1, 0, 4.0, None, 0.0, None)]


def test_churn_risk_has_an_answer_for_short_and_empty_data(spark):
    days = spark.createDataFrame([("H", JAN(1)), ("J", JAN(9))], "household_id string, transaction_date date")
    assert rows_of(churn.churn_risk(days)) == [("H", False, None, 0.5), ("J", False, None, 0.5)]
    assert rows_of(churn.churn_risk(days.where("household_id is null"))) == []


def test_summaries_of_a_landing_day_do_not_change_later(spark):
    raw = landed(spark, [(f"T{n}", household, "P", day, 1, 2.0, None) for n, (household, day) in enumerate(
        [("H", 1), ("H", 1), ("H", 3), ("J", 3), ("H", 4)])])
    late = raw.where("transaction_id = 'T0'").selectExpr(
        "* except (transaction_id, transaction_date, store_id, received_at)", "'L' as transaction_id", "'2024-12-30' as transaction_date",
        "'S0' as store_id", "timestamp '2025-01-06 12:00:00' as received_at")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-summaries-"))
    read = lambda: rows_of(monitoring.read_household_summaries(warehouse))
    monitoring.record_household_summaries(cleaning.clean_transactions(raw), warehouse)
    first = read()
    assert first == [("H", JAN(2), JAN(4), 1, 4.0, "S1", JAN(1), JAN(1)), ("H", JAN(4), JAN(5), 2, 6.0, "S1", JAN(1), JAN(3)),
                     ("H", JAN(5), None, 3, 8.0, "S1", JAN(1), JAN(4)), ("J", JAN(4), None, 1, 2.0, "S1", JAN(3), JAN(3))]
    more = cleaning.clean_transactions(raw.unionByName(late))
    monitoring.record_household_summaries(more, warehouse, [JAN(4)])
    assert read() == first
    monitoring.record_household_summaries(more, warehouse, [JAN(6)])
    assert [row for row in read() if row[1] == JAN(6)] == [("H", JAN(6), None, 4, 10.0, "S1", dt.date(2024, 12, 30), JAN(4))]
