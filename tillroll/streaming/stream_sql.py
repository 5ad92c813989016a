"""DuckDB SQL stating the final tables of the stream jobs, over the landed lines."""

from tillroll.plans.core_sql import (CLEAN_TRANSACTIONS_CTES, RAW_TRANSACTIONS_SQL, WS,
                                     parsed_date_sql)

STREAM_DEDUP_LINES_SQL = f"""
WITH r AS ({RAW_TRANSACTIONS_SQL})
SELECT * FROM r WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, file_name, line_no) = 1
"""

STREAM_HOUSEHOLD_RUNNING_SPEND_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTES}
SELECT household_id, count(*) AS lines, coalesce(sum(sales_amount), 0.0) AS spend,
       max(received_at) AS last_received_at
FROM clean_transactions GROUP BY household_id
"""

STREAM_STORE_DAY_TOTALS_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTES}
SELECT store_id, transaction_date, count(*) AS lines, sum(quantity)::BIGINT AS units,
       coalesce(sum(sales_amount), 0.0) AS sales, count(DISTINCT household_id) AS trips,
       count(DISTINCT household_id) AS households
FROM clean_transactions GROUP BY ALL
"""

STREAM_BASKETS_WATERMARK_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTES}
SELECT household_id || '_' || strftime(transaction_date, '%Y-%m-%d') AS basket_id, household_id,
       transaction_date, count(*) AS lines, sum(quantity)::BIGINT AS item_count,
       coalesce(sum(sales_amount), 0.0) AS total_spend
FROM clean_transactions
WHERE received_at < (transaction_date + INTERVAL 4 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
GROUP BY ALL
"""

STREAM_HOURLY_ARRIVALS_SQL = f"""
WITH r AS ({RAW_TRANSACTIONS_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       trim(store_id, '{WS}') AS store_id, count(*) AS lines,
       count(DISTINCT file_name) AS files, coalesce(sum(sales_amount), 0.0) AS sales
FROM r GROUP BY ALL
"""

STREAM_LATE_FILES_SQL = f"""
WITH f AS (
  SELECT file_name, min(received_at) AS first_received_at,
         max({parsed_date_sql('transaction_date')}) AS max_transaction_date, count(*) AS lines
  FROM txn_lines GROUP BY file_name)
SELECT file_name, first_received_at, max_transaction_date,
       date_diff('day', max_transaction_date, (first_received_at AT TIME ZONE 'UTC')::DATE)::INTEGER
         AS lag_days, lines
FROM f
WHERE max_transaction_date IS NOT NULL
  AND date_diff('day', max_transaction_date, (first_received_at AT TIME ZONE 'UTC')::DATE) > 2
"""
