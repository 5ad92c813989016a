"""DuckDB SQL stating what the report queries return, over the raw landing tables.

Each constant is an independent statement of one report, built on the CTEs of
the core statements; the tests run them in DuckDB and compare with Spark.
"""

from tillroll.plans.core_sql import (BASKETS_CTES, CLEAN_HOUSEHOLDS_CTES, CLEAN_TRANSACTIONS_CTES,
                                     DIM_PRODUCTS_CTES, HOUSEHOLD_SUMMARY_CTES, RAW_TRANSACTIONS_SQL,
                                     TRANSACTIONS_CLEAN_CTES, WS, parsed_date_sql)

_TC = f"WITH {TRANSACTIONS_CLEAN_CTES}"
_B = f"WITH {BASKETS_CTES}"
_HS = f"WITH {HOUSEHOLD_SUMMARY_CTES}"
WEEK = "date_trunc('week', transaction_date)::DATE"

STORE_DAILY_SALES_SQL = f"""{_TC}
SELECT store_id, transaction_date, count(*) AS lines, sum(quantity)::BIGINT AS units,
       coalesce(sum(sales_amount), 0.0) AS sales, count(DISTINCT basket_id) AS trips,
       count(DISTINCT household_id) AS households
FROM transactions_clean GROUP BY store_id, transaction_date
"""

DEPARTMENT_WEEKLY_SALES_SQL = f"""{_TC}, d AS (
  SELECT department, {WEEK} AS week_start, coalesce(sum(sales_amount), 0.0) AS sales,
         sum(quantity)::BIGINT AS units, count(*) AS lines,
         count(DISTINCT household_id) AS households
  FROM transactions_clean GROUP BY ALL)
SELECT *, CASE WHEN sum(sales) OVER (PARTITION BY week_start) = 0 THEN NULL
               ELSE sales / sum(sales) OVER (PARTITION BY week_start) END AS share
FROM d
"""

CATEGORY_ROLLUP_SQL = f"""{_TC}
SELECT department, category, (grouping(department) + grouping(category))::INTEGER AS level,
       coalesce(sum(sales_amount), 0.0) AS sales, sum(quantity)::BIGINT AS units,
       count(*) AS lines
FROM transactions_clean GROUP BY ROLLUP (department, category)
"""

BRAND_SHARE_SQL = f"""{_TC}, b AS (
  SELECT category, brand, coalesce(sum(sales_amount), 0.0) AS sales,
         sum(quantity)::BIGINT AS units
  FROM transactions_clean WHERE category IS NOT NULL GROUP BY category, brand)
SELECT category, brand, sales, units,
       CASE WHEN sum(sales) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE sales / sum(sales) OVER (PARTITION BY category) END AS share,
       row_number() OVER (PARTITION BY category ORDER BY sales DESC, brand ASC NULLS LAST)::INTEGER
         AS rank
FROM b
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""{_TC}, p AS (
  SELECT department, product_id, coalesce(sum(sales_amount), 0.0) AS sales,
         sum(quantity)::BIGINT AS units, count(DISTINCT household_id) AS households
  FROM transactions_clean WHERE department IS NOT NULL GROUP BY department, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY sales DESC, product_id)
                  ::INTEGER AS rank FROM p)
SELECT department, rank, product_id, sales, units, households FROM r WHERE rank <= 10
"""

TOP_HOUSEHOLDS_BY_STORE_SQL = f"""{_TC}, p AS (
  SELECT store_id, household_id, coalesce(sum(sales_amount), 0.0) AS spend, count(*) AS lines,
         count(DISTINCT basket_id) AS trips
  FROM transactions_clean WHERE store_id IS NOT NULL GROUP BY store_id, household_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY spend DESC, household_id)
                  ::INTEGER AS rank FROM p)
SELECT store_id, rank, household_id, spend, lines, trips FROM r WHERE rank <= 5
"""

PROMO_LIFT_SQL = f"""{_TC}, p AS (
  SELECT product_id,
         count(*) FILTER (WHERE coalesce(discount > 0, false)) AS promoted_lines,
         count(*) FILTER (WHERE NOT coalesce(discount > 0, false)) AS baseline_lines,
         coalesce(sum(sales_amount) FILTER (WHERE coalesce(discount > 0, false)), 0.0)
           AS promoted_sales,
         avg(sales_amount) FILTER (WHERE coalesce(discount > 0, false)) AS promoted_mean,
         avg(sales_amount) FILTER (WHERE NOT coalesce(discount > 0, false)) AS baseline_mean
  FROM transactions_clean GROUP BY product_id)
SELECT *,
  CASE WHEN baseline_mean IS NULL OR baseline_mean = 0 THEN NULL
       ELSE promoted_sales - baseline_mean * promoted_lines END AS incremental_sales,
  CASE WHEN baseline_mean IS NULL OR baseline_mean = 0 THEN NULL
       ELSE promoted_mean / baseline_mean - 1 END AS lift
FROM p
"""

PROMO_SHARE_BY_DEPARTMENT_SQL = f"""{_TC}, p AS (
  SELECT department, {WEEK} AS week_start, count(*) AS lines,
         count(*) FILTER (WHERE discount > 0) AS promoted_lines,
         coalesce(sum(sales_amount), 0.0) AS sales,
         coalesce(sum(sales_amount) FILTER (WHERE discount > 0), 0.0) AS promoted_sales,
         coalesce(sum(discount), 0.0) AS discount_total
  FROM transactions_clean GROUP BY ALL)
SELECT *, promoted_lines / lines AS line_share,
       CASE WHEN sales = 0 THEN NULL ELSE promoted_sales / sales END AS sales_share
FROM p
"""

PRODUCT_WEEKLY_VELOCITY_SQL = f"""{_TC}, p AS (
  SELECT product_id, {WEEK} AS week_start, any_value(department) AS department,
         sum(quantity)::BIGINT AS units, coalesce(sum(sales_amount), 0.0) AS sales,
         count(DISTINCT store_id) AS stores
  FROM transactions_clean GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY department, week_start ORDER BY units DESC)::INTEGER
            AS dept_rank
FROM p
"""

RETURNS_BY_STORE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTES},
unfloored AS (
  SELECT trim(store_id, '{WS}') AS store_id, trim(household_id, '{WS}') AS household_id,
         transaction_date, quantity, sales_amount
  FROM dated_t WHERE transaction_date IS NOT NULL)
SELECT store_id, {WEEK} AS week_start, count(*) AS return_lines,
       (-sum(quantity))::BIGINT AS units_returned,
       0.0 - coalesce(sum(sales_amount) FILTER (WHERE sales_amount < 0), 0.0) AS refund,
       count(DISTINCT household_id) AS households
FROM unfloored WHERE quantity < 0 GROUP BY ALL
"""

LOYALTY_TIER_SUMMARY_SQL = f"""{_HS}
SELECT loyalty_tier, count(*) AS households, sum(total_trips)::BIGINT AS trips,
       coalesce(sum(total_spend), 0.0) AS spend,
       coalesce(sum(total_spend), 0.0) / count(*) AS spend_per_household,
       sum(total_trips) / count(*) AS trips_per_household
FROM household_summary GROUP BY loyalty_tier
"""

ZIP_CODE_SPEND_SQL = f"""{_HS}
SELECT substr(trim(h.zip_code, '{WS}'), 1, 5) AS zip5, count(*) AS households,
       sum(s.total_trips)::BIGINT AS trips, coalesce(sum(s.total_spend), 0.0) AS spend
FROM household_summary s LEFT JOIN clean_households h ON s.household_id = h.household_id
GROUP BY 1
"""

HOUSEHOLD_WEEKLY_SQL = f"""{_TC}
SELECT household_id, {WEEK} AS week_start, coalesce(sum(sales_amount), 0.0) AS spend,
       count(DISTINCT basket_id) AS trips, sum(quantity)::BIGINT AS items,
       sum(quantity) / count(DISTINCT basket_id) AS items_per_trip
FROM transactions_clean GROUP BY ALL
"""

CATEGORY_MIX_SQL = f"""{_TC}, c AS (
  SELECT household_id, {WEEK} AS week_start, category, coalesce(sum(sales_amount), 0.0) AS spend,
         count(*) AS lines
  FROM transactions_clean GROUP BY ALL)
SELECT *, CASE WHEN sum(spend) OVER w = 0 THEN NULL ELSE spend / sum(spend) OVER w END AS share
FROM c WINDOW w AS (PARTITION BY household_id, week_start)
"""

CATEGORY_AFFINITY_SQL = f"""{_TC}, l AS (
  SELECT * FROM transactions_clean WHERE category IS NOT NULL AND sales_amount IS NOT NULL),
h AS (SELECT household_id, category, sum(sales_amount) AS household_spend FROM l GROUP BY ALL),
ht AS (SELECT household_id, sum(sales_amount) AS household_total FROM l GROUP BY ALL),
ct AS (SELECT category, sum(sales_amount) AS category_total FROM l GROUP BY ALL),
g AS (SELECT sum(sales_amount) AS grand_total FROM l)
SELECT h.household_id, h.category, h.household_spend, ht.household_total,
       CASE WHEN ht.household_total = 0 OR g.grand_total = 0 OR ct.category_total = 0 THEN NULL
            ELSE (h.household_spend / ht.household_total) / (ct.category_total / g.grand_total)
       END AS affinity
FROM h JOIN ht USING (household_id) JOIN ct USING (category), g
"""

WEEKEND_WEEKDAY_SPLIT_SQL = f"""{_TC}, s AS (
  SELECT household_id,
         coalesce(sum(sales_amount) FILTER (WHERE is_weekend), 0.0) AS weekend_spend,
         coalesce(sum(sales_amount) FILTER (WHERE NOT is_weekend), 0.0) AS weekday_spend,
         count(DISTINCT basket_id) FILTER (WHERE is_weekend) AS weekend_trips,
         count(DISTINCT basket_id) FILTER (WHERE NOT is_weekend) AS weekday_trips
  FROM transactions_clean GROUP BY household_id)
SELECT *, CASE WHEN weekend_spend + weekday_spend = 0 THEN NULL
               ELSE weekend_spend / (weekend_spend + weekday_spend) END AS weekend_share
FROM s
"""

BASKET_SIZE_HISTOGRAM_SQL = f"""{_B}, h AS (SELECT item_count, count(*) AS baskets FROM baskets GROUP BY ALL)
SELECT item_count, baskets, baskets / sum(baskets) OVER () AS share,
       sum(baskets) OVER (ORDER BY item_count NULLS FIRST) / sum(baskets) OVER () AS cumulative_share
FROM h
"""

ROLLING_ACTIVE_HOUSEHOLDS_SQL = f"""{_B},
days AS (SELECT unnest(generate_series(min(transaction_date), max(transaction_date),
                                       INTERVAL 1 DAY))::DATE AS day FROM baskets)
SELECT d.day,
       count(DISTINCT b.household_id) AS active_households,
       count(b.basket_id) AS baskets_7d,
       count(b.basket_id) FILTER (WHERE b.transaction_date = d.day) AS trips_today
FROM days d LEFT JOIN baskets b
  ON b.transaction_date BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.day
"""

HOUSEHOLD_RFM_SQL = f"""{_HS}, a AS (SELECT max(transaction_date) AS as_of FROM baskets),
m AS (SELECT household_id, date_diff('day', last_visit, a.as_of)::INTEGER AS recency_days,
             total_trips AS frequency, total_spend AS monetary FROM household_summary, a),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days, household_id) AS rr,
             row_number() OVER (ORDER BY frequency DESC, household_id) AS fr,
             row_number() OVER (ORDER BY monetary DESC, household_id) AS mr,
             count(*) OVER () AS n FROM m)
SELECT household_id, recency_days, frequency, monetary,
       (5 - floor(5 * (rr - 1) / n))::INTEGER AS r_score,
       (5 - floor(5 * (fr - 1) / n))::INTEGER AS f_score,
       (5 - floor(5 * (mr - 1) / n))::INTEGER AS m_score
FROM r
"""

HOUSEHOLD_COHORT_RETENTION_SQL = f"""{_B},
hw AS (SELECT DISTINCT household_id, date_trunc('week', transaction_date)::DATE AS wk FROM baskets),
c AS (SELECT household_id, min(wk) AS cohort_week FROM hw GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL),
last AS (SELECT max(wk) AS last_week FROM hw),
grid AS (SELECT s.cohort_week, s.cohort_size,
                unnest(range(0, (date_diff('day', s.cohort_week, l.last_week) // 7) + 1))
                  ::INTEGER AS weeks_since
         FROM sizes s, last l),
act AS (SELECT c.cohort_week, (date_diff('day', c.cohort_week, hw.wk) // 7)::INTEGER AS weeks_since,
               count(*) AS active
        FROM hw JOIN c USING (household_id) GROUP BY ALL)
SELECT g.cohort_week, g.weeks_since, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_week, weeks_since)
"""

NEW_HOUSEHOLDS_WEEKLY_SQL = f"""{_B},
b AS (SELECT household_id, date_trunc('week', transaction_date)::DATE AS week_start FROM baskets),
f AS (SELECT household_id, min(week_start) AS first_week FROM b GROUP BY ALL)
SELECT week_start, count(DISTINCT household_id) AS active,
       count(DISTINCT household_id) FILTER (WHERE week_start = first_week) AS new,
       count(DISTINCT household_id) - count(DISTINCT household_id)
         FILTER (WHERE week_start = first_week) AS returning,
       count(*) AS baskets
FROM b JOIN f USING (household_id) GROUP BY week_start
"""

HOUSEHOLD_INTERPURCHASE_GAP_SQL = f"""{_B},
g AS (SELECT household_id,
             date_diff('day', lag(transaction_date) OVER (PARTITION BY household_id
                                                          ORDER BY transaction_date),
                       transaction_date) AS gap
      FROM baskets)
SELECT household_id, count(*) AS gaps_count, avg(gap) AS mean_gap, min(gap)::INTEGER AS min_gap,
       max(gap)::INTEGER AS max_gap, quantile_cont(gap, 0.5) AS median_gap
FROM g WHERE gap IS NOT NULL GROUP BY household_id
"""

LAPSED_HOUSEHOLDS_SQL = f"""{_HS}, a AS (SELECT max(transaction_date) AS as_of FROM baskets)
SELECT household_id, last_visit, date_diff('day', last_visit, as_of)::INTEGER AS days_since,
       total_trips, total_spend, loyalty_tier
FROM household_summary, a WHERE date_diff('day', last_visit, as_of) > 28
"""

HOUSEHOLD_STORE_LOYALTY_SQL = f"""{_HS},
sv AS (SELECT household_id, count(DISTINCT store_id) AS stores_visited
       FROM transactions_clean GROUP BY ALL),
fv AS (SELECT b.household_id, count(*) FILTER (WHERE b.store_id = s.favorite_store) AS fav_trips
       FROM baskets b JOIN household_summary s USING (household_id) GROUP BY ALL)
SELECT s.household_id, coalesce(sv.stores_visited, 0) AS stores_visited, s.favorite_store,
       CASE WHEN s.favorite_store IS NULL THEN NULL ELSE fv.fav_trips / s.total_trips END
         AS favorite_share
FROM household_summary s LEFT JOIN sv USING (household_id) LEFT JOIN fv USING (household_id)
"""

HOUSEHOLD_WEEKLY_CHANGE_SQL = f"""{_TC},
w AS (SELECT household_id, {WEEK} AS week_start, coalesce(sum(sales_amount), 0.0) AS spend
      FROM transactions_clean GROUP BY ALL),
l AS (SELECT *, lag(week_start) OVER p AS prev_week_start, lag(spend) OVER p AS prev_spend
      FROM w WINDOW p AS (PARTITION BY household_id ORDER BY week_start))
SELECT household_id, week_start, prev_week_start,
       (date_diff('day', prev_week_start, week_start) // 7)::INTEGER AS weeks_between,
       spend, prev_spend, spend - prev_spend AS change,
       CASE WHEN prev_spend = 0 THEN NULL ELSE (spend - prev_spend) / prev_spend END AS pct_change
FROM l WHERE prev_week_start IS NOT NULL
"""

HOUSEHOLD_CUMULATIVE_SPEND_SQL = f"""{_B}
SELECT basket_id, household_id, transaction_date,
       row_number() OVER (PARTITION BY household_id ORDER BY transaction_date)::INTEGER
         AS trip_number,
       sum(total_spend) OVER (PARTITION BY household_id ORDER BY transaction_date
                              ROWS UNBOUNDED PRECEDING) AS cumulative_spend
FROM baskets
"""

PRODUCT_PENETRATION_SQL = f"""{_TC},
t AS (SELECT count(DISTINCT household_id) AS total FROM transactions_clean),
pb AS (SELECT product_id, household_id, count(DISTINCT transaction_date) AS days
       FROM transactions_clean GROUP BY ALL)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) / any_value(t.total) AS penetration,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate
FROM pb, t GROUP BY product_id
"""

PRODUCT_PAIRS_SQL = f"""{_TC},
m AS (SELECT DISTINCT order_id, product_id FROM transactions_clean WHERE order_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM m),
c AS (SELECT product_id, count(*) AS cnt FROM m GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
      FROM m a JOIN m b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING count(*) >= 10)
SELECT p.product_a, p.product_b, p.together, p.together / n.n AS support,
       p.together / ca.cnt AS confidence_ab, p.together / cb.cnt AS confidence_ba,
       p.together * n.n / (ca.cnt * cb.cnt) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, n
"""

PRODUCT_SIMILARITY_SQL = f"""{_TC},
m AS (SELECT DISTINCT household_id, product_id FROM transactions_clean),
sz AS (SELECT product_id, count(*) AS n FROM m GROUP BY ALL),
p AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS common
      FROM m a JOIN m b ON a.household_id = b.household_id AND a.product_id <> b.product_id
      GROUP BY ALL),
s AS (SELECT p.p, p.q, p.common, p.common / sqrt(sp.n * sq.n) AS similarity
      FROM p JOIN sz sp ON sp.product_id = p.p JOIN sz sq ON sq.product_id = p.q),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q)::INTEGER AS rank
      FROM s)
SELECT p AS product_id, rank, q AS neighbor_id, similarity, common AS common_households
FROM r WHERE rank <= 10
"""

STORE_OVERLAP_SQL = f"""{_TC},
m AS (SELECT DISTINCT store_id, household_id FROM transactions_clean WHERE store_id IS NOT NULL),
sz AS (SELECT store_id, count(*) AS n FROM m GROUP BY ALL),
p AS (SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared
      FROM m a JOIN m b ON a.household_id = b.household_id AND a.store_id < b.store_id
      GROUP BY ALL)
SELECT p.store_a, p.store_b, p.shared, sa.n AS households_a, sb.n AS households_b,
       p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN sz sa ON sa.store_id = p.store_a JOIN sz sb ON sb.store_id = p.store_b
"""

STAGE_COUNTS_SQL = f"""WITH {TRANSACTIONS_CLEAN_CTES},
raw_all AS ({RAW_TRANSACTIONS_SQL}),
dd AS (SELECT * FROM raw_all
       QUALIFY row_number() OVER (PARTITION BY transaction_id
                                  ORDER BY received_at, file_name, line_no) = 1)
SELECT 'raw' AS stage, (SELECT count(*) FROM raw_all) AS rows
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM dd)
UNION ALL SELECT 'keys_present', (SELECT count(*) FROM keyed_t)
UNION ALL SELECT 'dated', (SELECT count(*) FROM clean_transactions)
UNION ALL SELECT 'baskets', (SELECT count(DISTINCT basket_id) FROM transactions_clean)
UNION ALL SELECT 'households', (SELECT count(DISTINCT household_id) FROM transactions_clean)
"""

REJECTED_LINES_SQL = f"""WITH raw_all AS ({RAW_TRANSACTIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY received_at, file_name, line_no) AS rn
      FROM raw_all),
x AS (SELECT * EXCLUDE (rn),
             CASE WHEN rn > 1 THEN 'duplicate_id'
                  WHEN transaction_id IS NULL OR household_id IS NULL OR product_id IS NULL
                    THEN 'missing_key'
                  WHEN {parsed_date_sql('transaction_date')} IS NULL THEN 'bad_date' END AS reason
      FROM r)
SELECT * FROM x WHERE reason IS NOT NULL
"""

UNMATCHED_PRODUCTS_SQL = f"""{_TC}
SELECT count(*) AS lines,
       count(*) FILTER (WHERE department IS NULL) AS null_department_lines,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products)) AS orphan_lines,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products))
         AS orphan_products
FROM transactions_clean
"""

SPEND_RECONCILIATION_SQL = f"""{_HS},
l AS (SELECT 'lines' AS level, coalesce(sum(sales_amount), 0.0) AS spend,
             sum(quantity)::BIGINT AS items, count(DISTINCT basket_id) AS trips
      FROM transactions_clean),
b AS (SELECT 'baskets', coalesce(sum(total_spend), 0.0), sum(item_count)::BIGINT, count(*)
      FROM baskets),
h AS (SELECT 'households', coalesce(sum(total_spend), 0.0),
             sum(round(total_trips * avg_basket_size))::BIGINT, sum(total_trips)::BIGINT
      FROM household_summary),
a AS (SELECT * FROM l UNION ALL SELECT * FROM b UNION ALL SELECT * FROM h)
SELECT a.level, a.spend, a.items, a.trips,
       abs(a.spend - l.spend) <= 1e-9 * greatest(abs(a.spend), abs(l.spend))
         AND a.items = l.items AND a.trips = l.trips AS matches
FROM a, l
"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""{_TC}
SELECT transaction_id, count(*) AS occurrences FROM transactions_clean
GROUP BY transaction_id HAVING count(*) > 1
"""

ROSTER_CONFLICTS_SQL = f"""WITH {CLEAN_HOUSEHOLDS_CTES}
SELECT household_id, count(*) AS rows,
       count(DISTINCT upper(trim(loyalty_tier, '{WS}'))) AS distinct_tiers,
       count(DISTINCT household_size) AS distinct_sizes, min(line_no) AS kept_line_no
FROM raw_h WHERE household_id IS NOT NULL GROUP BY household_id HAVING count(*) > 1
"""

CATALOG_CONFLICTS_SQL = f"""WITH {DIM_PRODUCTS_CTES},
kept AS (SELECT product_id, line_no FROM raw_p
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
kept_named AS (SELECT k.product_id, k.line_no FROM kept k
               JOIN raw_p r ON r.product_id = k.product_id AND r.line_no = k.line_no
               WHERE r.product_name IS NOT NULL),
g AS (SELECT trim(product_id, '{WS}') AS tid, count(*) AS rows,
             count(DISTINCT unit_price) AS distinct_prices,
             count(DISTINCT upper(trim(department, '{WS}'))) AS distinct_departments,
             count(*) FILTER (WHERE product_id <> trim(product_id, '{WS}')) AS padded_rows
      FROM raw_p WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT g.tid AS product_id, g.rows, g.distinct_prices, g.distinct_departments, g.padded_rows,
       kn.line_no AS kept_line_no
FROM g LEFT JOIN kept_named kn ON kn.product_id = g.tid
"""

ORPHAN_HOUSEHOLDS_SQL = f"""{_TC}, {CLEAN_HOUSEHOLDS_CTES}
SELECT household_id, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       coalesce(sum(sales_amount), 0.0) AS spend, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM transactions_clean
WHERE household_id NOT IN (SELECT household_id FROM clean_households)
GROUP BY household_id
"""

LATE_LINES_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTES}
SELECT transaction_id, store_id, transaction_date, received_at, file_name, line_no,
       date_diff('day', transaction_date, (received_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS lag_days
FROM clean_transactions
WHERE date_diff('day', transaction_date, (received_at AT TIME ZONE 'UTC')::DATE) > 2
"""

PRICE_DEVIATION_LINES_SQL = f"""{_TC}, d AS (
  SELECT file_name, line_no, transaction_id, product_id, store_id, quantity, unit_price,
         (sales_amount + coalesce(discount, 0.0)) / quantity AS paid_unit_price
  FROM transactions_clean
  WHERE quantity > 0 AND sales_amount IS NOT NULL AND unit_price > 0)
SELECT *, paid_unit_price / unit_price - 1 AS deviation FROM d
WHERE abs(paid_unit_price / unit_price - 1) > 0.2
"""

APPROX_TOP_PRODUCTS_SQL = f"""{_TC}
SELECT product_id, count(*) AS lines_est FROM transactions_clean GROUP BY ALL
ORDER BY lines_est DESC, product_id LIMIT 100
"""

HOUSEHOLD_SPEND_FORECAST_SQL = f"""{_TC},
w AS (SELECT household_id, {WEEK} AS week_start, coalesce(sum(sales_amount), 0.0) AS spend
      FROM transactions_clean GROUP BY ALL),
l AS (SELECT max(week_start) AS last_week FROM w),
h AS (SELECT household_id, min(week_start) AS first_week, count(*) AS active_weeks,
             sum(spend) AS total,
             sum(spend * pow(0.7, date_diff('day', week_start, l.last_week) // 7))
               AS weighted
      FROM w, l GROUP BY household_id, l.last_week)
SELECT h.household_id, (l.last_week + INTERVAL 7 DAY)::DATE AS forecast_week,
       (date_diff('day', h.first_week, l.last_week) // 7 + 1)::INTEGER AS weeks_observed,
       h.active_weeks,
       h.total / (date_diff('day', h.first_week, l.last_week) // 7 + 1) AS mean_weekly_spend,
       h.weighted / ((1 - pow(0.7, date_diff('day', h.first_week, l.last_week) // 7 + 1)) / 0.3)
         AS forecast_spend
FROM h, l
"""

STORE_WEEKLY_KPIS_SQL = f"""{_B}
SELECT store_id, {WEEK} AS week_start, count(*) AS baskets,
       count(DISTINCT household_id) AS households, coalesce(sum(total_spend), 0.0) AS spend,
       coalesce(sum(total_spend), 0.0) / count(*) AS spend_per_basket,
       sum(item_count) / count(*) AS items_per_basket,
       count(*) FILTER (WHERE isodow(transaction_date) >= 6) / count(*) AS weekend_share
FROM baskets GROUP BY ALL
"""

DEPARTMENT_BASKET_PENETRATION_SQL = f"""{_TC},
w AS (SELECT {WEEK} AS week_start, count(DISTINCT basket_id) AS week_baskets
      FROM transactions_clean GROUP BY ALL)
SELECT {WEEK} AS week_start, department, count(DISTINCT basket_id) AS baskets,
       any_value(w.week_baskets) AS week_baskets,
       count(DISTINCT basket_id) / any_value(w.week_baskets) AS penetration
FROM transactions_clean JOIN w ON w.week_start = {WEEK}
WHERE department IS NOT NULL GROUP BY 1, 2
"""
