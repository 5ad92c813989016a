"""Sales and household reports over the hand-made delivery, with results worked out by hand.

Its clean lines, by week (Monday start):

    2024-01-01  H1  P1 DAIRY/MILK     S2   Fri 5th  2 for 7.00
                H1  P2 BAKERY/BREAD   S10  Fri 5th  1 for 4.00
                H1  P1 DAIRY/MILK     -    Sat 6th  0 for 0.00 (a return, floored)
                H1  P9 -/-            S10  Sat 6th  3 for 6.00
                H2  P3 -/MISC         S2   Sun 7th  1, amount missing
    2024-01-08  H9  P2 BAKERY/BREAD   -    Mon 8th  2 for 8.00 and 1 for 4.00
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_edge_fixture import frames  # a fixture
from tillroll.operators import cleaning, households, sales

FIFTH, SIXTH, SEVENTH, EIGHTH = (dt.date(2024, 1, day) for day in (5, 6, 7, 8))
WEEK_1, WEEK_2 = dt.date(2024, 1, 1), EIGHTH


@pytest.fixture(scope="module")
def delivery(frames):
    """Raw lines, enriched lines, baskets and household summary; one bread line is promoted."""
    raw, _, enriched, baskets, summary = frames
    promoted = (F.col("transaction_id") == "T08") & (F.col("quantity") == 1)
    enriched = enriched.withColumn("discount", F.when(promoted, 1.0).otherwise(0.0))
    kept = [frame.cache() for frame in (enriched, baskets, summary)]
    yield raw, *kept
    for frame in kept:
        frame.unpersist()


def _rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


def check(report, expected):
    assert _rounded(map(tuple, report.collect())) == _rounded(expected)


def test_store_reports(delivery):
    raw, enriched, baskets, _ = delivery
    check(sales.store_daily_sales(enriched), [
        ("S2", FIFTH, 1, 2, 7.0, 1, 1), ("S10", FIFTH, 1, 1, 4.0, 1, 1), (None, SIXTH, 1, 0, 0.0, 1, 1),
        ("S10", SIXTH, 1, 3, 6.0, 1, 1), ("S2", SEVENTH, 1, 1, 0.0, 1, 1), (None, EIGHTH, 2, 3, 12.0, 1, 1)])
    check(sales.top_households_by_store(enriched), [
        ("S2", 1, "H1", 7.0, 1, 1), ("S2", 2, "H2", 0.0, 1, 1), ("S10", 1, "H1", 10.0, 2, 2)])
    check(sales.store_weekly_kpis(baskets), [
        ("S2", WEEK_1, 2, 2, 11.0, 5.5, 2.0, 0.5), ("S10", WEEK_1, 1, 1, 6.0, 6.0, 3.0, 1.0),
        (None, WEEK_2, 1, 1, 12.0, 12.0, 3.0, 0.0)])
    unfloored = cleaning.clean_transactions(raw, floor_negatives=False, order=("line_no",))
    check(sales.returns_by_store(unfloored), [(None, WEEK_1, 1, 1, 3.5, 1)])


def test_department_and_product_reports(delivery):
    _, enriched, _, _ = delivery
    check(sales.department_weekly_sales(enriched), [
        ("DAIRY", WEEK_1, 7.0, 2, 2, 1, 7 / 17), ("BAKERY", WEEK_1, 4.0, 1, 1, 1, 4 / 17),
        (None, WEEK_1, 6.0, 4, 2, 2, 6 / 17), ("BAKERY", WEEK_2, 12.0, 3, 2, 1, 1.0)])
    check(sales.category_rollup(enriched), [
        ("DAIRY", "MILK", 0, 7.0, 2, 2), ("DAIRY", None, 1, 7.0, 2, 2),
        ("BAKERY", "BREAD", 0, 16.0, 4, 3), ("BAKERY", None, 1, 16.0, 4, 3),
        (None, None, 0, 6.0, 3, 1), (None, "MISC", 0, 0.0, 1, 1), (None, None, 1, 6.0, 4, 2),
        (None, None, 2, 29.0, 10, 7)])
    check(sales.brand_share(enriched), [
        ("MILK", "ACME", 7.0, 2, 1.0, 1), ("BREAD", "ACME", 16.0, 4, 1.0, 1), ("MISC", "ACME", 0.0, 1, None, 1)])
    check(sales.top_products_by_department(enriched), [
        ("DAIRY", 1, "P1", 7.0, 2, 1), ("BAKERY", 1, "P2", 16.0, 4, 2)])
    check(sales.product_weekly_velocity(enriched), [
        ("P1", WEEK_1, "DAIRY", 2, 7.0, 1, 1), ("P2", WEEK_1, "BAKERY", 1, 4.0, 1, 1),
        ("P9", WEEK_1, None, 3, 6.0, 1, 1), ("P3", WEEK_1, None, 1, 0.0, 1, 2),
        ("P2", WEEK_2, "BAKERY", 3, 12.0, 0, 1)])
    check(sales.department_basket_penetration(enriched), [
        (WEEK_1, "DAIRY", 2, 3, 2 / 3), (WEEK_1, "BAKERY", 1, 3, 1 / 3), (WEEK_2, "BAKERY", 1, 1, 1.0)])
    check(households.product_penetration(enriched), [
        ("P1", 1, 1, 1 / 3, 1.0), ("P2", 2, 0, 2 / 3, 0.0), ("P3", 1, 0, 1 / 3, 0.0), ("P9", 1, 0, 1 / 3, 0.0)])


def test_promotion_reports(delivery):
    _, enriched, _, _ = delivery
    # Bread without a promotion sells at 4 and 8 a line, so 6 on average; the promoted line brought 4.
    check(sales.promo_lift(enriched), [
        ("P1", 0, 2, 0.0, None, 3.5, 0.0, None), ("P2", 1, 2, 4.0, 4.0, 6.0, -2.0, -1 / 3),
        ("P3", 0, 1, 0.0, None, None, None, None), ("P9", 0, 1, 0.0, None, 6.0, 0.0, None)])
    check(sales.promo_share_by_department(enriched), [
        ("DAIRY", WEEK_1, 2, 0, 7.0, 0.0, 0.0, 0.0, 0.0), ("BAKERY", WEEK_1, 1, 0, 4.0, 0.0, 0.0, 0.0, 0.0),
        (None, WEEK_1, 2, 0, 6.0, 0.0, 0.0, 0.0, 0.0), ("BAKERY", WEEK_2, 2, 1, 12.0, 4.0, 1.0, 0.5, 1 / 3)])


def test_household_spend_reports(spark, delivery):
    _, enriched, baskets, summary = delivery
    check(households.household_weekly(enriched), [
        ("H1", WEEK_1, 17.0, 2, 6, 3.0), ("H2", WEEK_1, 0.0, 1, 1, 1.0), ("H9", WEEK_2, 12.0, 1, 3, 3.0)])
    check(households.category_mix(enriched), [
        ("H1", WEEK_1, "MILK", 7.0, 2, 7 / 17), ("H1", WEEK_1, "BREAD", 4.0, 1, 4 / 17),
        ("H1", WEEK_1, None, 6.0, 1, 6 / 17), ("H2", WEEK_1, "MISC", 0.0, 1, None),
        ("H9", WEEK_2, "BREAD", 12.0, 2, 1.0)])
    # Of 23 spent in known categories, 7 went on milk and 16 on bread.
    check(households.category_affinity(enriched), [
        ("H1", "MILK", 7.0, 11.0, 23 / 11), ("H1", "BREAD", 4.0, 11.0, 23 / 44), ("H9", "BREAD", 12.0, 12.0, 23 / 16)])
    check(households.household_cumulative_spend(baskets), [
        ("H1_2024-01-05", "H1", FIFTH, 1, 11.0), ("H1_2024-01-06", "H1", SIXTH, 2, 17.0),
        ("H2_2024-01-07", "H2", SEVENTH, 1, 0.0), ("H9_2024-01-08", "H9", EIGHTH, 1, 12.0)])
    check(sales.loyalty_tier_summary(summary), [
        ("GOLD", 1, 2, 17.0, 17.0, 2.0), ("SILVER", 1, 1, 0.0, 0.0, 1.0), (None, 1, 1, 12.0, 12.0, 1.0)])
    roster = spark.createDataFrame([("H1", " 01234-9"), ("H2", "45202")], "household_id string, zip_code string")
    check(sales.zip_code_spend(summary, roster), [
        ("01234", 1, 2, 17.0), ("45202", 1, 1, 0.0), (None, 1, 1, 12.0)])
    weekly = spark.createDataFrame([("H1", WEEK_1, 10.0), ("H1", dt.date(2024, 1, 15), 5.0), ("H2", WEEK_1, 1.0)],
                                   "household_id string, week_start date, spend double")
    check(households.household_weekly_change(weekly), [
        ("H1", dt.date(2024, 1, 15), WEEK_1, 2, 5.0, 10.0, -5.0, -0.5)])


def test_household_visit_reports(delivery):
    _, enriched, baskets, summary = delivery
    check(households.weekend_weekday_split(baskets), [
        ("H1", 6.0, 11.0, 1, 1, 6 / 17), ("H2", 0.0, 0.0, 1, 0, None), ("H9", 0.0, 12.0, 0, 1, 0.0)])
    check(households.basket_size_histogram(baskets), [(1, 1, 0.25, 0.25), (3, 3, 0.75, 1.0)])
    check(households.rolling_active_households(baskets, days=2), [
        (FIFTH, 1, 1, 1), (SIXTH, 1, 2, 1), (SEVENTH, 2, 2, 1), (EIGHTH, 2, 2, 1)])
    # Of three households, ranks 1, 2 and 3 score 5, 4 and 2; H2 and H9 tie on trips.
    check(households.household_rfm(summary, EIGHTH), [
        ("H1", 2, 2, 17.0, 2, 5, 5), ("H2", 1, 1, 0.0, 4, 4, 2), ("H9", 0, 1, 12.0, 5, 2, 4)])
    check(households.household_cohort_retention(baskets), [
        (WEEK_1, 0, 2, 2, 1.0), (WEEK_1, 1, 2, 0, 0.0), (WEEK_2, 0, 1, 1, 1.0)])
    check(households.new_households_weekly(baskets), [(WEEK_1, 2, 2, 0, 3), (WEEK_2, 1, 1, 0, 1)])
    check(households.household_interpurchase_gap(baskets), [("H1", 1, 1.0, 1, 1, 1.0)])
    check(households.lapsed_households(summary, EIGHTH, lapse_days=1), [("H1", SIXTH, 2, 2, 17.0, "GOLD")])
    # H1 went once to each store; the smaller id wins.
    check(households.household_store_loyalty(enriched, baskets), [
        ("H1", 2, "S10", 0.5), ("H2", 1, "S2", 1.0), ("H9", 0, None, None)])
