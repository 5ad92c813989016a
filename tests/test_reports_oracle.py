"""Report queries agree with independent DuckDB statements of the same definitions."""

import os

import pytest

from tests.oracle import assert_same_rows, duck
from tillroll.plans import reports, reports_sql

NAMES = [
    "store_daily_sales", "department_weekly_sales", "category_rollup", "brand_share",
    "top_products_by_department", "top_households_by_store", "promo_lift",
    "promo_share_by_department", "product_weekly_velocity", "returns_by_store",
    "loyalty_tier_summary", "zip_code_spend", "household_weekly", "category_mix",
    "category_affinity", "weekend_weekday_split", "basket_size_histogram",
    "rolling_active_households", "household_rfm", "household_cohort_retention",
    "new_households_weekly", "household_interpurchase_gap", "lapsed_households",
    "household_store_loyalty", "household_weekly_change", "household_cumulative_spend",
    "product_penetration", "product_pairs", "product_similarity", "store_overlap",
    "stage_counts", "rejected_lines", "unmatched_products", "spend_reconciliation",
    "duplicate_transaction_ids", "roster_conflicts", "catalog_conflicts", "orphan_households",
    "late_lines", "price_deviation_lines", "approx_top_products", "household_spend_forecast",
    "store_weekly_kpis", "department_basket_penetration",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_oracle(spark, sf_small, name):
    sql = getattr(reports_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(reports, name)(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_oracle_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    sql = getattr(reports_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(reports, name)(spark, odd), duck(odd), sql)
