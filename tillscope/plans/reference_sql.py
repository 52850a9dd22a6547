"""What reports return, stated once more in plain SQL (DuckDB) over the raw tables.

These queries say what is right, not how to get it at scale: each is one
statement over views named as the raw tables. The tests compare the reports
with them.
"""

from __future__ import annotations

from ..functions.dates import DAY_FIRST_PATTERN
from ..sources.raw import SALE_CONTENT


def _agreed(table: str, id_col: str, columns: str = "*", condition: str = "true") -> str:
    """Distinct rows of ``table`` whose id has no second, different row."""
    return f"""(SELECT * FROM (SELECT DISTINCT {columns} FROM {table} WHERE {id_col} IS NOT NULL AND {condition})
    QUALIFY count(*) OVER (PARTITION BY {id_col}) = 1)"""


_TIME = f"""CASE WHEN regexp_full_match(date_time, '{DAY_FIRST_PATTERN.removeprefix("^").removesuffix(chr(92) + "z")}')
    THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END"""
_FIELDS = "hour, day, week_of_month, week_of_year, month, quarter, year"

# The steps that reports share; only those that a query uses are run.
SALES_STEPS = f"""
WITH times AS {_agreed("raw_time", "time_id", f"time_id, {_TIME} AS sold_at, {_FIELDS}", f"{_TIME} IS NOT NULL")},
customers AS {_agreed("raw_customer", "customer_id")},
items AS {_agreed("raw_item", "item_id")},
stores AS {_agreed("raw_store", "store_id")},
payments AS {_agreed("raw_payment", "payment_id")},
marked AS (
  SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY {", ".join(SALE_CONTENT)}) AS redelivered FROM raw_sales
),
valid_sales AS (
  SELECT m.*, t.sold_at, t.year, t.month, i.item_name, i.category, s.region, s.district, s.upazila, p.payment_type
  FROM marked m JOIN times t USING (time_id) JOIN customers USING (customer_id) JOIN items i USING (item_id)
  JOIN stores s USING (store_id) JOIN payments p USING (payment_id)
  WHERE NOT redelivered
),
regions AS (
  SELECT customer_id, region FROM valid_sales
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sold_at DESC, region ASC NULLS LAST) = 1
),
metrics AS (
  SELECT customer_id, CAST(floor((epoch((SELECT max(sold_at) FROM valid_sales)) - epoch(max(sold_at))) / 86400) + 1 AS BIGINT) AS recency,
         count(order_id) AS frequency, CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) AS monetary
  FROM valid_sales GROUP BY customer_id
),
edges AS (
  SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS m FROM metrics
),
scores AS (
  SELECT metrics.*, CAST(5 - len(list_filter(r, lambda e: e < recency)) AS INT) AS r_score,
         CAST(1 + len(list_filter(f, lambda e: e < frequency)) AS INT) AS f_score,
         CAST(1 + len(list_filter(m, lambda e: e < monetary::DOUBLE)) AS INT) AS m_score
  FROM metrics, edges
),
rfm AS (
  SELECT scores.*, concat(r_score, f_score, m_score) AS rfm_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion' WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
              WHEN r_score >= 2 THEN 'Hibernating' ELSE 'Potential' END AS segment, region
  FROM scores LEFT JOIN regions USING (customer_id)
),
cohorts AS (
  SELECT customer_id, order_id, sold_at AS order_date, total_price, date_trunc('month', sold_at)::DATE AS order_month,
         min(date_trunc('month', sold_at)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
  FROM valid_sales
),
top_names AS (
  SELECT item_name, count(*) AS lines FROM valid_sales WHERE item_name IS NOT NULL GROUP BY ALL ORDER BY lines DESC, item_name LIMIT 30
)
"""

REVENUE_BY_REGION = f"{SALES_STEPS} SELECT region, sum(total_price) AS total_revenue FROM valid_sales GROUP BY region"
REVENUE_BY_YEAR = f"{SALES_STEPS} SELECT year, sum(total_price) AS revenue FROM valid_sales GROUP BY year"
REVENUE_BY_MONTH = f"{SALES_STEPS} SELECT month, sum(total_price) AS total_revenue FROM valid_sales GROUP BY month"
SALES_DAILY = f"""{SALES_STEPS}
SELECT sold_at::DATE AS order_date, region, sum(total_price) AS revenue FROM valid_sales GROUP BY ALL"""
DIM_REGION = f"{SALES_STEPS} SELECT DISTINCT region FROM stores"
CUSTOMER_FIRST_PURCHASE = f"""{SALES_STEPS}
SELECT customer_id, min(sold_at) AS first_purchase_date FROM valid_sales GROUP BY customer_id"""
CUSTOMER_TRANSACTIONS = f"{SALES_STEPS} SELECT customer_id, order_id, sold_at AS order_date, total_price FROM valid_sales"
SALES_WITH_REGION = f"""{SALES_STEPS}
SELECT customer_id, regions.region, order_id, sold_at AS order_date, total_price FROM valid_sales LEFT JOIN regions USING (customer_id)"""
CUSTOMER_ITEMS = f"{SALES_STEPS} SELECT customer_id, item_name FROM valid_sales"
CALENDAR_VIEW = f"""{SALES_STEPS}
SELECT row_number() OVER (ORDER BY time_id) AS time_key, sold_at::DATE AS date, year(sold_at)::INT AS year, month(sold_at)::INT AS month,
       monthname(sold_at) AS month_name, quarter(sold_at)::INT AS quarter FROM times"""
DIM_CUSTOMER_REGION = f"""{SALES_STEPS}, keyed AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM customers)
SELECT customer_key, customer_id, c_name AS customer_name, contact, region FROM keyed JOIN regions USING (customer_id)"""
RFM_CUSTOMER_SCORES = f"""{SALES_STEPS}
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment, region FROM rfm"""
SEGMENT_AVG_MONETARY = f"{SALES_STEPS} SELECT segment, avg(monetary)::DOUBLE AS avg_monetary FROM rfm GROUP BY segment"
SEGMENT_PROFILE = f"""{SALES_STEPS}
SELECT segment, round_even(avg(monetary), 2) AS monetary_mean, sum(monetary)::DOUBLE AS monetary_sum,
       round_even(avg(frequency), 2) AS frequency_mean, round_even(avg(recency), 2) AS recency_mean FROM rfm GROUP BY segment"""
TOP_CUSTOMERS = f"""{SALES_STEPS}
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INT) AS rank, customer_id, monetary, segment, region
FROM rfm ORDER BY rank LIMIT 10"""
SEGMENT_REVENUE_SHARE = f"""{SALES_STEPS}
SELECT segment, 100.0 * sum(monetary)::DOUBLE / (SELECT sum(monetary) FROM rfm)::DOUBLE AS share_pct FROM rfm GROUP BY segment"""
SEGMENT_COUNTS = f"{SALES_STEPS} SELECT segment, count(*) AS customers FROM rfm GROUP BY segment"
CHURN_RISK_BY_REGION = f"""{SALES_STEPS}
SELECT region, count(*) AS customers, count(*) FILTER (r_score <= 2) AS at_risk, 100.0 * at_risk / customers AS at_risk_pct
FROM rfm GROUP BY region"""
USER_REGION_REVENUE = f"""{SALES_STEPS}
SELECT user_name, region, sum(total_price) AS total_revenue
FROM (SELECT DISTINCT * FROM report_grants) JOIN valid_sales USING (region) GROUP BY ALL"""
COHORT_ASSIGNMENTS = f"""{SALES_STEPS}
SELECT *, CAST(date_diff('month', cohort_month, order_month) + 1 AS INT) AS cohort_index FROM cohorts"""
COHORT_ANALYSIS = f"""{SALES_STEPS}
SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort_month, order_month) + 1 AS INT) AS cohort_index,
       count(DISTINCT customer_id) AS active_customers FROM cohorts GROUP BY ALL"""
BASKETS = f"""{SALES_STEPS}
SELECT customer_id, list_sort(list(DISTINCT item_name)) AS items FROM valid_sales JOIN top_names USING (item_name) GROUP BY customer_id"""
BASKET_LINES = f"""{SALES_STEPS}
SELECT customer_id, item_name, count(*) AS lines FROM valid_sales JOIN top_names USING (item_name) GROUP BY ALL"""
REPURCHASE_REMINDERS = f"""{SALES_STEPS}, days AS (
  SELECT DISTINCT customer_id, item_name, sold_at::DATE AS day FROM valid_sales WHERE item_name IS NOT NULL AND coalesce(quantity, 0) >= 0
), gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, item_name ORDER BY day) AS gap FROM days)
SELECT customer_id, item_name, count(*) AS purchase_days, max(day) AS last_purchase, median(gap)::DOUBLE AS usual_gap,
       max(day) + CAST(floor(median(gap) + 0.5) AS INT) AS due_date FROM gaps GROUP BY ALL HAVING count(*) >= 3"""
REVENUE_CHANGE_DRIVERS = f"""{SALES_STEPS}, scoped AS (
  SELECT 'all' AS scope, NULL AS region, customer_id, year(sold_at) AS y, total_price FROM valid_sales
  UNION ALL SELECT 'region', region, customer_id, year(sold_at), total_price FROM valid_sales
), years AS (SELECT unnest(range(min(year(sold_at)) + 1, max(year(sold_at)) + 1)) AS year FROM valid_sales),
pairs AS (
  SELECT scope, region, customer_id, years.year, min(y) AS first, bool_or(y = years.year) AS now, bool_or(y = years.year - 1) AS earlier,
         coalesce(sum(total_price) FILTER (y = years.year - 1), 0) AS before, coalesce(sum(total_price) FILTER (y = years.year), 0) AS after
  FROM scoped JOIN years ON y <= years.year GROUP BY ALL HAVING now OR earlier
)
SELECT scope, region, year::INT AS year, CASE WHEN first = year THEN 'new' WHEN NOT earlier THEN 'returned' WHEN NOT now THEN 'lost'
       WHEN after > before THEN 'grown' WHEN after < before THEN 'shrunk' ELSE 'unchanged' END AS driver, count(*) AS customers,
       CAST(sum(before) AS DECIMAL(20,2)) AS revenue_before, CAST(sum(after) AS DECIMAL(20,2)) AS revenue_after FROM pairs GROUP BY ALL"""
SEGMENT_LONG_TERM_REVENUE = f"""{SALES_STEPS}, years AS (
  SELECT unnest(range(min(year(sold_at)) + 1, max(year(sold_at)) + 1))::INT AS year FROM valid_sales
), known AS (
  SELECT y.year, customer_id, max(sold_at) AS last, count(order_id)::DOUBLE AS f, coalesce(sum(total_price), 0)::DOUBLE AS m
  FROM valid_sales v JOIN years y ON year(v.sold_at) < y.year GROUP BY ALL
), aged AS (SELECT *, floor((epoch(max(last) OVER (PARTITION BY year)) - epoch(last)) / 86400) + 1 AS r FROM known),
bounds AS (
  SELECT year, quantile_cont(r, [0.2, 0.4, 0.6, 0.8]) AS rs, quantile_cont(f, [0.2, 0.4, 0.6, 0.8]) AS fs,
         quantile_cont(m, [0.2, 0.4, 0.6, 0.8]) AS ms FROM aged GROUP BY year
), binned AS (
  SELECT year, customer_id, 5 - len(list_filter(rs, lambda e: e < r)) AS r, 1 + len(list_filter(fs, lambda e: e < f)) AS f,
         1 + len(list_filter(ms, lambda e: e < m)) AS m FROM aged JOIN bounds USING (year)
), named AS (
  SELECT year, customer_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champion' WHEN r >= 3 AND f >= 3 THEN 'Loyal'
         WHEN r >= 2 THEN 'Hibernating' ELSE 'Potential' END AS segment FROM binned
), spent AS (SELECT customer_id, year(sold_at) AS year, coalesce(sum(total_price), 0) AS revenue FROM valid_sales GROUP BY ALL)
SELECT n.year AS segment_year, segment, y.year AS sales_year, count(*) AS customers, count(revenue) AS active_customers,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM named n JOIN years y ON y.year >= n.year LEFT JOIN spent s ON s.customer_id = n.customer_id AND s.year = y.year GROUP BY ALL"""
