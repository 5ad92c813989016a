"""DuckDB SQL stating what the decision and monitoring queries return, over the raw landing tables."""

from tillroll.plans.core_sql import CLEAN_TRANSACTIONS_CTES, TRANSACTIONS_CLEAN_CTES, WS, parsed_date_sql
from tillroll.plans.reports_sql import PRODUCT_SIMILARITY_SQL, WEEK
from tillroll.sources.contracts import TRANSACTIONS_CONTRACT

_CT = f"WITH {CLEAN_TRANSACTIONS_CTES}"
_TC = f"WITH {TRANSACTIONS_CLEAN_CTES}"

RETURN_MATCHES_SQL = f"""{_CT},
lines AS (
  SELECT trim(transaction_id, '{WS}') AS transaction_id, trim(household_id, '{WS}') AS household_id,
         trim(product_id, '{WS}') AS product_id, trim(file_name, '{WS}') AS file_name, line_no,
         transaction_date, quantity, received_at
  FROM dated_t WHERE transaction_date IS NOT NULL)
SELECT r.file_name, r.line_no, any_value(r.household_id) AS household_id, any_value(r.product_id) AS product_id,
       any_value(r.transaction_date) AS return_date, any_value(-r.quantity)::BIGINT AS units_returned,
       arg_max(p.transaction_id, (p.transaction_date, p.received_at, p.file_name, p.line_no)) AS purchase_transaction_id,
       max(p.transaction_date) AS purchase_date,
       date_diff('day', max(p.transaction_date), any_value(r.transaction_date))::INTEGER AS days_since_purchase
FROM lines r LEFT JOIN lines p ON p.household_id = r.household_id AND p.product_id = r.product_id
     AND p.quantity > 0 AND p.transaction_date <= r.transaction_date
WHERE r.quantity < 0 GROUP BY r.file_name, r.line_no
"""

SALES_RESTATEMENT_SQL = f"""{_CT},
lines AS (
  SELECT trim(store_id, '{WS}') AS store_id, transaction_date, greatest(quantity, 0) AS units,
         CASE WHEN sales_amount < 0 THEN 0.0 ELSE sales_amount END AS sales, first_copy, last_copy
  FROM (SELECT * REPLACE ({parsed_date_sql('transaction_date')} AS transaction_date),
               row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, file_name, line_no) = 1 AS first_copy,
               row_number() OVER (PARTITION BY transaction_id
                                  ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1 AS last_copy
        FROM raw_t WHERE transaction_id IS NOT NULL)
  WHERE household_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT store_id, transaction_date,
       coalesce(sum(units) FILTER (WHERE first_copy), 0)::BIGINT AS reported_units,
       coalesce(sum(units) FILTER (WHERE last_copy), 0)::BIGINT AS corrected_units,
       coalesce(sum(sales) FILTER (WHERE first_copy), 0.0) AS reported_sales,
       coalesce(sum(sales) FILTER (WHERE last_copy), 0.0) AS corrected_sales
FROM lines WHERE first_copy OR last_copy GROUP BY ALL
"""

PROMO_EVENTS_SQL = f"""{_CT},
w AS (SELECT product_id, {WEEK} AS week, sum(quantity)::BIGINT AS units,
             count(*) FILTER (WHERE discount > 0) >= 0.5 * count(*) AS promoted
      FROM clean_transactions GROUP BY ALL),
b AS (SELECT min(transaction_date) AS first_day, max(transaction_date) AS last_day FROM clean_transactions),
starts AS (SELECT * FROM w WHERE promoted AND NOT EXISTS (
             FROM w p WHERE p.product_id = w.product_id AND p.promoted AND p.week = w.week - 7)),
runs AS (SELECT s.product_id, s.week AS start_week,
                (SELECT min(e.week) FROM w e WHERE e.product_id = s.product_id AND e.promoted AND e.week >= s.week
                 AND NOT EXISTS (FROM w n WHERE n.product_id = s.product_id AND n.promoted AND n.week = e.week + 7)) AS end_week
         FROM starts s)
SELECT r.product_id, start_week, ((end_week - start_week) // 7 + 1)::BIGINT AS weeks,
       (SELECT sum(units) FROM w WHERE w.product_id = r.product_id AND week BETWEEN start_week AND end_week)::BIGINT AS units,
       CASE WHEN start_week > first_day
            THEN coalesce((SELECT units FROM w WHERE w.product_id = r.product_id AND week = start_week - 7), 0) END AS units_before,
       CASE WHEN end_week + 7 <= last_day
            THEN coalesce((SELECT units FROM w WHERE w.product_id = r.product_id AND week = end_week + 7), 0) END AS units_after
FROM runs r, b
"""

PRICE_ELASTICITY_SQL = f"""{_CT},
w AS (SELECT product_id, {WEEK} AS week, ln(sum(quantity)) AS y, sum(sales_amount) / sum(quantity) AS price
      FROM clean_transactions WHERE quantity > 0 AND sales_amount > 0 GROUP BY ALL),
m AS (SELECT *, ln(price) - avg(ln(price)) OVER (PARTITION BY product_id) AS dx,
             y - avg(y) OVER (PARTITION BY product_id) AS dy FROM w),
s AS (SELECT product_id, count(*) AS weeks, min(price) AS min_price, max(price) AS max_price,
             CASE WHEN count(*) >= 3 AND ln(max(price)) - ln(min(price)) >= 0.01 THEN sum(dx * dy) / sum(dx * dx) END AS slope
      FROM m GROUP BY ALL)
SELECT product_id, weeks, min_price, max_price, CASE WHEN abs(slope) <= 1e-9 THEN 0.0 ELSE slope END AS elasticity FROM s
"""

HOUSEHOLD_RECOMMENDATIONS_SQL = f"""{_TC},
similar_products AS ({PRODUCT_SIMILARITY_SQL}),
bought AS (SELECT DISTINCT household_id, product_id FROM transactions_clean),
candidates AS (
  SELECT b.household_id, s.neighbor_id AS product_id, count(*) AS score
  FROM bought b JOIN similar_products s USING (product_id)
  WHERE s.neighbor_id IN (SELECT product_id FROM dim_products) GROUP BY ALL),
ranked AS (
  SELECT c.*, n.buyers, row_number() OVER (PARTITION BY household_id ORDER BY score DESC, buyers DESC, c.product_id)::INTEGER AS rank
  FROM candidates c JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL) n USING (product_id)
  WHERE NOT EXISTS (FROM bought b WHERE b.household_id = c.household_id AND b.product_id = c.product_id))
SELECT household_id, rank, product_id, score, buyers FROM ranked WHERE rank <= 10
"""

BRAND_SWITCHING_SQL = f"""{_TC},
d AS (SELECT DISTINCT household_id, category, transaction_date, brand FROM transactions_clean
      WHERE quantity > 0 AND category IS NOT NULL AND brand IS NOT NULL),
n AS (SELECT household_id, category, transaction_date, lead(transaction_date) OVER (
        PARTITION BY household_id, category ORDER BY transaction_date) AS next_date
      FROM (SELECT DISTINCT household_id, category, transaction_date FROM d)),
m AS (SELECT a.category, a.brand AS from_brand, b.brand AS to_brand, a.household_id
      FROM d a JOIN n USING (household_id, category, transaction_date)
      JOIN d b ON b.household_id = a.household_id AND b.category = a.category AND b.transaction_date = n.next_date),
c AS (SELECT category, from_brand, to_brand, count(*) AS moves, count(DISTINCT household_id) AS households FROM m GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY category, from_brand) AS share FROM c
"""

_NULL_RATIOS = " UNION ALL ".join(
    f"SELECT day, 'null_ratio', '{c}', count(*) FILTER (WHERE {c} IS NULL) / count(*), 0.05 FROM r GROUP BY day"
    for c in TRANSACTIONS_CONTRACT.required_columns)

LANDING_QUALITY_HISTORY_SQL = f"""{_TC},
r AS (SELECT *, received_at::DATE AS day,
             row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, file_name, line_no) > 1 AS repeated
      FROM raw_t),
t AS (SELECT received_at::DATE AS day, count(*) AS kept, count(*) FILTER (WHERE department IS NULL) AS unmatched
      FROM transactions_clean GROUP BY ALL),
n AS (SELECT day, count(*) AS lines FROM r GROUP BY day),
checks(landing_day, "check", "column", observed, threshold) AS (
  SELECT day, 'row_count', NULL::VARCHAR, lines::DOUBLE, 10.0 FROM n
  UNION ALL {_NULL_RATIOS}
  UNION ALL SELECT day, 'duplicate_ratio', 'transaction_id', count(*) FILTER (WHERE repeated) / count(*), 0.01 FROM r GROUP BY day
  UNION ALL SELECT day, 'dropped_ratio', NULL, 1 - coalesce(kept, 0) / lines, NULL FROM n LEFT JOIN t USING (day)
  UNION ALL SELECT day, 'unmatched_ratio', 'department', unmatched / kept, NULL FROM n LEFT JOIN t USING (day))
SELECT *, CASE WHEN "check" = 'row_count' THEN observed >= threshold ELSE observed <= threshold END AS passed,
       avg(observed) OVER (PARTITION BY "check", "column" ORDER BY landing_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
FROM checks
"""

REPLENISHMENT_DUE_SQL = f"""{_CT},
d AS (SELECT DISTINCT household_id, product_id, transaction_date FROM clean_transactions WHERE quantity > 0),
p AS (SELECT household_id, product_id, count(*) AS purchase_days, max(transaction_date) AS last_purchase,
             (max(transaction_date) - min(transaction_date)) / (count(*) - 1) AS mean_gap_days,
             ((SELECT max(transaction_date) FROM clean_transactions) - max(transaction_date))::INTEGER AS days_since
      FROM d GROUP BY ALL HAVING count(*) >= 3)
FROM p WHERE days_since >= mean_gap_days
"""

MISSING_STORE_DAYS_SQL = f"""{_CT},
s AS (SELECT store_id, min(transaction_date) AS first_day FROM clean_transactions WHERE store_id IS NOT NULL GROUP BY ALL),
calendar AS (SELECT store_id, unnest(generate_series(first_day, (SELECT max(transaction_date) FROM clean_transactions),
                                                     INTERVAL 1 DAY))::DATE AS transaction_date FROM s),
d AS (SELECT c.store_id, c.transaction_date, count(t.transaction_id) AS lines
      FROM calendar c LEFT JOIN clean_transactions t USING (store_id, transaction_date) GROUP BY ALL),
u AS (SELECT d.*, (SELECT median(coalesce(p.lines, 0)) FROM range(1, 8) r(weeks) LEFT JOIN d p
                   ON p.store_id = d.store_id AND p.transaction_date = d.transaction_date - 7 * r.weeks::INTEGER)::BIGINT AS usual_lines
      FROM d)
FROM u WHERE lines < 0.5 * usual_lines
"""

SHELF_GAPS_SQL = f"""{_CT},
s AS (SELECT store_id, product_id, transaction_date, sum(quantity) AS units FROM clean_transactions
      WHERE quantity > 0 AND store_id IS NOT NULL GROUP BY ALL),
shelf AS (SELECT p.store_id, p.product_id, o.transaction_date, s.units,
                 row_number() OVER (PARTITION BY p.store_id, p.product_id ORDER BY o.transaction_date) AS day
          FROM (SELECT store_id, product_id, min(transaction_date) AS first_day FROM s GROUP BY ALL) p
          JOIN (SELECT DISTINCT store_id, transaction_date FROM s) o ON o.store_id = p.store_id AND o.transaction_date >= first_day
          LEFT JOIN s ON s.store_id = p.store_id AND s.product_id = p.product_id AND s.transaction_date = o.transaction_date),
total AS (SELECT store_id, product_id, count(*) AS days, sum(units) AS units FROM shelf GROUP BY ALL),
runs AS (SELECT store_id, product_id, transaction_date, day - row_number() OVER (
                PARTITION BY store_id, product_id ORDER BY transaction_date) AS run FROM shelf WHERE units IS NULL)
SELECT store_id, product_id, min(transaction_date) AS start_date, max(transaction_date) AS end_date, count(*) AS open_days,
       any_value(units) * count(*) / any_value(days) AS expected_units
FROM runs JOIN total USING (store_id, product_id) GROUP BY store_id, product_id, run HAVING expected_units >= 5
"""

PROMO_CATEGORY_EFFECT_SQL = f"""{_TC},
w AS (SELECT category, product_id, {WEEK} AS week, sum(quantity) AS units,
             count(*) FILTER (WHERE discount > 0) >= 0.5 * count(*) AS promoted
      FROM transactions_clean WHERE category IS NOT NULL GROUP BY ALL),
c AS (SELECT category, week, sum(units) AS units FROM w GROUP BY ALL),
g AS (SELECT p.product_id, p.category, coalesce(w.promoted, false) AS promoted, coalesce(w.units, 0) AS own, c.units AS whole
      FROM (SELECT DISTINCT product_id, category FROM w WHERE promoted) p JOIN c USING (category)
      LEFT JOIN w ON w.product_id = p.product_id AND w.week = c.week)
SELECT product_id, category, count(*) FILTER (WHERE promoted) AS promo_weeks, count(*) FILTER (WHERE NOT promoted) AS other_weeks,
       avg(own) FILTER (WHERE promoted) AS own_promo, avg(own) FILTER (WHERE NOT promoted) AS own_other,
       avg(whole - own) FILTER (WHERE promoted) AS rest_promo, avg(whole - own) FILTER (WHERE NOT promoted) AS rest_other
FROM g GROUP BY ALL
"""

HOUSEHOLD_SUMMARY_HISTORY_SQL = f"""{_CT},
l AS (SELECT *, received_at::DATE AS landed FROM clean_transactions),
v AS (SELECT DISTINCT household_id, landed AS landing_day FROM l),
b AS (SELECT household_id, landing_day, transaction_date, sum(sales_amount) AS spend,
             arg_min(store_id, (received_at, file_name, line_no)) FILTER (WHERE store_id IS NOT NULL) AS store_id
      FROM v JOIN l USING (household_id) WHERE landed <= landing_day GROUP BY ALL),
f AS (SELECT household_id, landing_day, store_id FROM b WHERE store_id IS NOT NULL GROUP BY household_id, landing_day, store_id
      QUALIFY row_number() OVER (PARTITION BY household_id, landing_day ORDER BY count(*) DESC, store_id) = 1)
SELECT household_id, landing_day, lead(landing_day) OVER (PARTITION BY household_id ORDER BY landing_day) AS valid_to,
       count(*) AS total_trips, coalesce(sum(spend), 0.0) AS total_spend, any_value(f.store_id) AS favorite_store,
       min(transaction_date) AS first_visit, max(transaction_date) AS last_visit
FROM b LEFT JOIN f USING (household_id, landing_day) GROUP BY household_id, landing_day
"""
