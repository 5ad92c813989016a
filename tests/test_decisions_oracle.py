"""Decision and monitoring queries agree with independent DuckDB statements, and keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tillroll.plans import decisions, decisions_sql, monitoring

QUERIES = [decisions.return_matches, decisions.sales_restatement, decisions.promo_events, decisions.price_elasticity,
           decisions.household_recommendations, decisions.brand_switching, monitoring.landing_quality_history,
           decisions.replenishment_due, decisions.missing_store_days, decisions.shelf_gaps, decisions.promo_category_effect,
           monitoring.household_summary_history]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_statement(spark, data_root, query, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data), duck(data), getattr(decisions_sql, query.__name__.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_demand_forecast_does_no_worse_than_the_week_before(spark, data_root, folder):
    found = decisions.product_demand_forecast(spark, os.path.join(data_root, folder))
    error, repeated, bad = found.agg(
        F.sum(F.abs(F.col("test_forecast") - F.col("last_units"))), F.sum(F.abs(F.col("previous_units") - F.col("last_units"))),
        F.count_if(~(F.col("test_forecast") >= 0) | ~(F.col("forecast") >= 0) | F.col("forecast").isNull())).first()
    assert error <= repeated and bad == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_churn_risk_beats_one_number_for_all(spark, data_root, folder):
    found = decisions.household_churn_risk(spark, os.path.join(data_root, folder)).toPandas()
    assert found.household_id.is_unique and found.risk.between(0, 1).all()
    tested = found.dropna(subset="test_risk")
    share = tested.churned.mean()
    assert ((tested.test_risk - tested.churned) ** 2).mean() < share * (1 - share)
