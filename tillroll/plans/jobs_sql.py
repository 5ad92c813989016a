"""DuckDB SQL stating what the whole-job queries store or return."""

from tillroll.plans.core_sql import (BASKETS_SQL, HOUSEHOLD_SUMMARY_CTES, HOUSEHOLD_SUMMARY_SQL,
                                     RAW_TRANSACTIONS_SQL, TRANSACTIONS_CLEAN_SQL, WS)
from tillroll.plans.core_sql import DIM_PRODUCTS_SQL, FACT_TRANSACTIONS_SQL
from tillroll.plans.reports_sql import HOUSEHOLD_WEEKLY_SQL, PROMO_LIFT_SQL, REJECTED_LINES_SQL

CONFORM_TRANSACTIONS_SQL = """
SELECT transaction_id, household_id, product_id, store_id, transaction_date,
       CAST(quantity AS BIGINT) AS quantity, CAST(sales_amount AS DOUBLE) AS sales_amount
FROM txn_lines
"""

WAREHOUSE_REFRESH_SQL = f"""
SELECT 'transactions_clean' AS table_name, (SELECT count(*) FROM ({TRANSACTIONS_CLEAN_SQL})) AS row_count
UNION ALL SELECT 'baskets', (SELECT count(*) FROM ({BASKETS_SQL}))
UNION ALL SELECT 'household_summary', (SELECT count(*) FROM ({HOUSEHOLD_SUMMARY_SQL}))
"""

WAREHOUSE_REFRESH_RESUME_SQL = WAREHOUSE_REFRESH_SQL

STAR_SCHEMA_REFRESH_SQL = f"""
SELECT 'fact_transactions' AS table_name, (SELECT count(*) FROM ({FACT_TRANSACTIONS_SQL})) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM ({DIM_PRODUCTS_SQL}))
UNION ALL SELECT 'household_weekly', (SELECT count(*) FROM ({HOUSEHOLD_WEEKLY_SQL}))
UNION ALL SELECT 'promo_lift', (SELECT count(*) FROM ({PROMO_LIFT_SQL}))
"""

TABLE_STATS_SQL = f"""
SELECT 'transactions_clean' AS table_name, (SELECT count(*) FROM ({TRANSACTIONS_CLEAN_SQL})) AS row_count,
       ['transaction_id', 'household_id', 'product_id', 'store_id', 'transaction_date', 'quantity',
        'sales_amount', 'order_id', 'discount', 'received_at', 'file_name', 'line_no',
        'department', 'category', 'brand', 'unit_price', 'line_total', 'day_of_week',
        'is_weekend', 'basket_id'] AS columns
UNION ALL SELECT 'baskets', (SELECT count(*) FROM ({BASKETS_SQL})),
       ['basket_id', 'household_id', 'transaction_date', 'store_id', 'item_count',
        'unique_products', 'total_spend', 'avg_item_price', 'departments_visited',
        'category_breadth']
UNION ALL SELECT 'household_summary', (SELECT count(*) FROM ({HOUSEHOLD_SUMMARY_SQL})),
       ['household_id', 'total_trips', 'total_spend', 'avg_basket_size', 'avg_basket_spend',
        'favorite_store', 'first_visit', 'last_visit', 'days_active', 'loyalty_tier',
        'household_size']
"""

PARTITIONED_FACT_LOAD_SQL = f"""
SELECT *, date_trunc('month', transaction_date)::DATE AS txn_month FROM ({FACT_TRANSACTIONS_SQL})
"""

UPSERT_TRANSACTIONS_SQL = f"""
WITH r AS ({RAW_TRANSACTIONS_SQL})
SELECT * REPLACE (trim(transaction_id, '{WS}') AS transaction_id) FROM r
WHERE trim(transaction_id, '{WS}') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(transaction_id, '{WS}')
                           ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
"""

INCREMENTAL_FILE_LOAD_SQL = """
SELECT * FROM txn_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""

CSV_ROUND_TRIP_SQL = f"""
WITH r AS ({RAW_TRANSACTIONS_SQL})
SELECT row_number() OVER (ORDER BY received_at, file_name, line_no) AS _ord,
       transaction_id, household_id, product_id, store_id, transaction_date, order_id, file_name
FROM r
"""

HOUSEHOLD_ERASURE_SQL = f"""WITH {HOUSEHOLD_SUMMARY_CTES},
gone AS (SELECT household_id FROM household_summary
         WHERE date_diff('day', last_visit, (SELECT max(transaction_date) FROM baskets)) > 90),
stored AS (SELECT 'transactions_clean' AS table_name, household_id FROM transactions_clean
           UNION ALL SELECT 'baskets', household_id FROM baskets
           UNION ALL SELECT 'household_summary', household_id FROM household_summary
           UNION ALL SELECT 'rejected_lines', trim(household_id, '{WS}') FROM ({REJECTED_LINES_SQL}))
SELECT table_name, count(*) FILTER (WHERE household_id IN (FROM gone)) AS erased_rows,
       count(*) FILTER (WHERE household_id IS NULL OR household_id NOT IN (FROM gone)) AS row_count
FROM stored GROUP BY table_name
"""
