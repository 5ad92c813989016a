"""DuckDB SQL stating what the core queries return, over the raw landing tables.

These are independent statements of the cleaning, enrichment and rollup rules,
used by the tests to check the Spark queries.  Each constant is one SELECT
over the views ``txn_lines``, ``product_catalog`` and ``household_roster``.
"""

from tillroll.functions.text import NULL_TOKENS, UNICODE_WHITESPACE

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
WS = UNICODE_WHITESPACE


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _trim(c: str) -> str:
    return f"trim({c}, '{WS}')"


# Raw transaction lines with null tokens and NaN amounts nulled.
RAW_TRANSACTIONS_SQL = f"""
SELECT {_tok('transaction_id')}, {_tok('household_id')}, {_tok('product_id')},
       {_tok('store_id')}, {_tok('transaction_date')}, quantity,
       CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS sales_amount,
       {_tok('order_id')},
       CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
       received_at, {_tok('file_name')}, line_no
FROM txn_lines
"""

# Accepted purchase-day spellings as (shape, strptime format), first match wins.
DATE_SHAPES = (
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    (r"[A-Za-z]{3} \d{1,2}, \d{4}", "%b %d, %Y"),
    (r"\d{8}", "%Y%m%d"),
)


def parsed_date_sql(c: str) -> str:
    parts = [f"CASE WHEN regexp_full_match({c}, '{shape}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END"
             for shape, fmt in DATE_SHAPES]
    return "coalesce(" + ", ".join(parts) + ")"


# Stages of transaction cleaning, as CTEs: dedup, keys, dates, floor and trim.
CLEAN_TRANSACTIONS_CTES = f"""
raw_t AS ({RAW_TRANSACTIONS_SQL}),
dedup_t AS (
  SELECT * FROM raw_t WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY received_at, file_name, line_no) = 1),
keyed_t AS (SELECT * FROM dedup_t WHERE household_id IS NOT NULL AND product_id IS NOT NULL),
dated_t AS (SELECT * REPLACE ({parsed_date_sql('transaction_date')} AS transaction_date) FROM keyed_t),
clean_transactions AS (
  SELECT {_trim('transaction_id')} AS transaction_id, {_trim('household_id')} AS household_id,
         {_trim('product_id')} AS product_id, {_trim('store_id')} AS store_id,
         transaction_date,
         CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
         CASE WHEN sales_amount < 0 THEN 0.0 ELSE sales_amount END AS sales_amount,
         {_trim('order_id')} AS order_id, discount, received_at,
         {_trim('file_name')} AS file_name, line_no
  FROM dated_t WHERE transaction_date IS NOT NULL)
"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_TRANSACTIONS_CTES} SELECT * FROM clean_transactions"

# Product dimension: first row per exact id in line order, labels normalised.
DIM_PRODUCTS_CTES = f"""
raw_p AS (
  SELECT {_tok('product_id')}, {_tok('product_name')}, {_tok('department')}, {_tok('category')},
         {_tok('subcategory')}, {_tok('brand')},
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, line_no
  FROM product_catalog),
dim_products AS (
  SELECT product_id, product_name, upper({_trim('department')}) AS department,
         upper({_trim('category')}) AS category, subcategory, upper({_trim('brand')}) AS brand,
         CASE WHEN unit_price < 0 THEN 0.0 ELSE unit_price END AS unit_price
  FROM (SELECT * FROM raw_p
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1)
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
"""

DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_CTES} SELECT * FROM dim_products"

CLEAN_HOUSEHOLDS_CTES = f"""
raw_h AS (
  SELECT {_tok('household_id')}, {_tok('loyalty_tier')}, household_size, {_tok('zip_code')}, line_no
  FROM household_roster),
clean_households AS (
  SELECT household_id, upper({_trim('loyalty_tier')}) AS loyalty_tier,
         CASE WHEN household_size < 1 THEN 1 ELSE household_size END AS household_size, zip_code
  FROM (SELECT * FROM raw_h
        QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY line_no) = 1)
  WHERE household_id IS NOT NULL)
"""

CLEAN_HOUSEHOLDS_SQL = f"WITH {CLEAN_HOUSEHOLDS_CTES} SELECT * FROM clean_households"

TRANSACTIONS_CLEAN_CTES = f"""
{CLEAN_TRANSACTIONS_CTES}, {DIM_PRODUCTS_CTES},
transactions_clean AS (
  SELECT t.*, p.department, p.category, p.brand, p.unit_price,
         t.quantity * p.unit_price AS line_total,
         dayname(t.transaction_date) AS day_of_week,
         isodow(t.transaction_date) >= 6 AS is_weekend,
         t.household_id || '_' || strftime(t.transaction_date, '%Y-%m-%d') AS basket_id
  FROM clean_transactions t LEFT JOIN dim_products p ON t.product_id = p.product_id)
"""

TRANSACTIONS_CLEAN_SQL = f"WITH {TRANSACTIONS_CLEAN_CTES} SELECT * FROM transactions_clean"

BASKETS_CTES = f"""
{TRANSACTIONS_CLEAN_CTES},
baskets AS (
  SELECT basket_id, any_value(household_id) AS household_id,
         any_value(transaction_date) AS transaction_date,
         first(store_id ORDER BY received_at, file_name, line_no)
           FILTER (WHERE store_id IS NOT NULL) AS store_id,
         CAST(sum(quantity) AS BIGINT) AS item_count,
         count(DISTINCT product_id) AS unique_products,
         coalesce(sum(sales_amount), 0.0) AS total_spend,
         avg(sales_amount) AS avg_item_price,
         count(DISTINCT department) AS departments_visited,
         count(DISTINCT category) AS category_breadth
  FROM transactions_clean GROUP BY basket_id)
"""

BASKETS_SQL = f"WITH {BASKETS_CTES} SELECT * FROM baskets"

HOUSEHOLD_SUMMARY_CTES = f"""
{BASKETS_CTES}, {CLEAN_HOUSEHOLDS_CTES},
store_rank AS (
  SELECT household_id, store_id,
         row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, store_id) AS r
  FROM baskets WHERE store_id IS NOT NULL GROUP BY household_id, store_id),
household_summary AS (
  SELECT b.household_id, count(*) AS total_trips, sum(b.total_spend) AS total_spend,
         avg(b.item_count) AS avg_basket_size, avg(b.total_spend) AS avg_basket_spend,
         any_value(s.store_id) AS favorite_store,
         min(b.transaction_date) AS first_visit, max(b.transaction_date) AS last_visit,
         CAST(date_diff('day', min(b.transaction_date), max(b.transaction_date)) AS INTEGER) AS days_active,
         any_value(h.loyalty_tier) AS loyalty_tier, any_value(h.household_size) AS household_size
  FROM baskets b
  LEFT JOIN store_rank s ON s.household_id = b.household_id AND s.r = 1
  LEFT JOIN clean_households h ON h.household_id = b.household_id
  GROUP BY b.household_id)
"""

HOUSEHOLD_SUMMARY_SQL = f"WITH {HOUSEHOLD_SUMMARY_CTES} SELECT * FROM household_summary"

FACT_TRANSACTIONS_SQL = f"""
WITH {TRANSACTIONS_CLEAN_CTES}
SELECT order_id, household_id, product_id, quantity, unit_price, discount, transaction_date,
       quantity * unit_price - coalesce(discount, 0.0) AS line_total
FROM transactions_clean
"""
