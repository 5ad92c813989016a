"""The core queries agree with independent DuckDB statements of the same rules."""

import pytest

from tests.oracle import assert_same_rows, duck
from tillroll.plans import core, core_sql

CASES = [
    ("clean_transactions", core.clean_transactions, core_sql.CLEAN_TRANSACTIONS_SQL),
    ("dim_products", core.dim_products, core_sql.DIM_PRODUCTS_SQL),
    ("clean_households", core.clean_households, core_sql.CLEAN_HOUSEHOLDS_SQL),
    ("transactions_clean", core.transactions_clean, core_sql.TRANSACTIONS_CLEAN_SQL),
    ("baskets", core.baskets, core_sql.BASKETS_SQL),
    ("household_summary", core.household_summary, core_sql.HOUSEHOLD_SUMMARY_SQL),
    ("fact_transactions", core.fact_transactions, core_sql.FACT_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_core_matches_oracle(spark, sf_small, name, query, sql):
    assert_same_rows(query(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_core_matches_oracle_on_odd_rows(spark, data_root, name, query, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert_same_rows(query(spark, odd), duck(odd), sql)
