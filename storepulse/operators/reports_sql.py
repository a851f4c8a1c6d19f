"""The reports stated in plain SQL, written independently of the Spark code, for DuckDB.

These state what each report returns in plain SQL over the raw tables
(`receipt_export`, `branch_roster`), so tests can check the Spark plans against a
second engine. Exact rounding uses the same integer rule as the Spark code:
hundredths = (2|a| + |b|) // 2|b| on 10^9-scaled integers, signed.
"""

from __future__ import annotations

from storepulse.schema import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def _present(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _scaled(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(28,9)) * 1000000000 AS HUGEINT)"


def ratio_sql(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """DuckDB text of factor * num / den rounded half away from zero, exactly."""
    a = f"({_scaled(num)} * {factor * 10**scale})"
    b = _scaled(den)
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST({10**-scale} AS DECIMAL({scale + 1},{scale}))"
    value = f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{scale}))"
    return f"(CASE WHEN {den} <> 0 THEN {value} END)"


def money_sql(x: str, scale: int = 2) -> str:
    """DuckDB text of a decimal rounded half away from zero."""
    return f"CAST(ROUND({x}, {scale}) AS DECIMAL(38,{scale}))"


# The cleaned rows of receipt_export, as a common table expression named `clean`.
CLEAN_RECEIPTS_CTE = f"""
clean AS (
  SELECT invoice_id, branch, city, category, unit_price, quantity, date, time,
         payment_method, rating, profit_margin,
         unit_price * quantity AS total_revenue,
         unit_price * quantity * profit_margin AS profit,
         source_file, received_at
  FROM (
    SELECT CAST(invoice_id AS BIGINT) AS invoice_id,
           {_present('"Branch"')} AS branch,
           {_present('"City"')} AS city,
           {_present('category')} AS category,
           CAST(replace({_present('unit_price')}, '$', '') AS DECIMAL(12,2)) AS unit_price,
           CAST({_present('quantity')} AS DECIMAL(10,3)) AS quantity,
           CAST(strptime({_present('"date"')}, '%d/%m/%y') AS DATE) AS date,
           {_present('"time"')} AS time,
           {_present('payment_method')} AS payment_method,
           CAST({_present('rating')} AS DECIMAL(4,2)) AS rating,
           CAST({_present('profit_margin')} AS DECIMAL(5,4)) AS profit_margin,
           source_file, received_at
    FROM receipt_export
    WHERE {_present('unit_price')} IS NOT NULL AND {_present('quantity')} IS NOT NULL
  ) typed
)"""

CLEAN_RECEIPTS_SQL = f"WITH {CLEAN_RECEIPTS_CTE}\nSELECT * FROM clean"

_HOUR = "TRY_CAST(regexp_extract(time, '^([0-9]+)', 1) AS INTEGER)"
_BAND = (
    f"CASE WHEN {_HOUR} < 12 THEN '1. Morning (before 12pm)' "
    f"WHEN {_HOUR} < 17 THEN '2. Afternoon (12-5pm)' ELSE '3. Evening (after 5pm)' END"
)
_TIER = (
    "CASE WHEN rating < 6 THEN '1. Low (below 6)' WHEN rating < 8 THEN '2. Medium (6-8)' "
    "ELSE '3. High (8+)' END"
)

TOP_SELLING_PRODUCTS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, CAST(SUM(quantity) AS DECIMAL(20,3)) AS total_units_sold,
       COUNT(*) AS transaction_count, {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY category
ORDER BY total_units_sold DESC NULLS LAST, category ASC NULLS FIRST"""

HIGHEST_REVENUE_CATEGORIES_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, {money_sql('SUM(total_revenue)')} AS total_revenue,
       {ratio_sql('SUM(unit_price)', 'COUNT(unit_price)')} AS avg_unit_price,
       CAST(RANK() OVER (ORDER BY SUM(total_revenue) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM clean GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS FIRST"""

BRANCH_PERFORMANCE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT branch, city, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_basket_value,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_customer_rating
FROM clean GROUP BY branch, city
ORDER BY total_revenue DESC NULLS LAST, branch ASC NULLS FIRST, city ASC NULLS FIRST"""

HIGH_REVENUE_CITIES_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT city, COUNT(DISTINCT branch) AS branch_count, SUM(total_revenue) AS rev
      FROM clean GROUP BY city ORDER BY rev DESC NULLS LAST, city ASC NULLS FIRST LIMIT 15)
SELECT city, branch_count, {money_sql('rev')} AS total_revenue,
       {ratio_sql('rev', 'branch_count')} AS revenue_per_branch
FROM g ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS FIRST"""

MONTHLY_REVENUE_TREND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT strftime(date, '%Y-%m') AS sales_month, {money_sql('SUM(total_revenue)')} AS total_revenue,
       COUNT(*) AS transaction_count,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_transaction_value
FROM clean GROUP BY 1 ORDER BY sales_month ASC NULLS FIRST"""

CATEGORY_PROFITABILITY_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, {money_sql('SUM(total_revenue)')} AS total_revenue,
       {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(profit)', 'SUM(total_revenue)', 100)} AS profit_margin_pct
FROM clean GROUP BY category
ORDER BY profit_margin_pct DESC NULLS LAST, category ASC NULLS FIRST"""

PAYMENT_METHOD_TRENDS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT payment_method, COUNT(*) AS n, SUM(total_revenue) AS rev FROM clean GROUP BY 1),
t AS (SELECT *, (SELECT SUM(n) FROM g) AS total FROM g)
SELECT payment_method, n AS transaction_count,
       {ratio_sql('n', 'total', 100)} AS pct_of_all_transactions,
       {ratio_sql('rev', 'n')} AS avg_transaction_value
FROM t
ORDER BY transaction_count DESC, payment_method ASC NULLS FIRST"""

DAY_OF_WEEK_PATTERN_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT dayname(date) AS day_of_week, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_transaction_value
FROM clean GROUP BY dayname(date), dayofweek(date)
ORDER BY dayofweek(date) ASC NULLS FIRST"""

BRANCH_RANK_WITHIN_CITY_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT city, branch, {money_sql('SUM(profit)')} AS total_profit,
       CAST(RANK() OVER (PARTITION BY city ORDER BY SUM(profit) DESC NULLS LAST) AS INTEGER)
         AS profit_rank_in_city
FROM clean GROUP BY city, branch
ORDER BY city ASC NULLS FIRST, profit_rank_in_city ASC, branch ASC NULLS FIRST"""

_UNDERPERFORMING_BODY = f"""WITH {CLEAN_RECEIPTS_CTE},
b AS (SELECT branch, city, ROUND(SUM(total_revenue), 2) AS t FROM clean GROUP BY branch, city),
n AS (SELECT *, (SELECT SUM(t) FROM b) AS tt, (SELECT COUNT(*) FROM b) AS k FROM b)
SELECT branch, city, CAST(t AS DECIMAL(38,2)) AS total_revenue,
       {ratio_sql('tt', 'k')} AS network_avg_revenue,
       {ratio_sql('t * k - tt', 'k')} AS revenue_gap_vs_avg
FROM n
WHERE t * k < tt
ORDER BY t ASC, branch ASC NULLS FIRST, city ASC NULLS FIRST"""

UNDERPERFORMING_BRANCHES_SQL = _UNDERPERFORMING_BODY + "\nLIMIT 15"
UNDERPERFORMING_BRANCHES_ALL_SQL = _UNDERPERFORMING_BODY

TIME_OF_DAY_PATTERN_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT {_BAND} AS time_of_day, COUNT(*) AS transaction_count,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_transaction_value,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_rating
FROM clean GROUP BY 1 ORDER BY time_of_day"""

RATING_VS_SPEND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT {_TIER} AS rating_tier, COUNT(*) AS transaction_count,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_transaction_value,
       {ratio_sql('SUM(quantity)', 'COUNT(*)')} AS avg_items_per_basket
FROM clean GROUP BY 1 ORDER BY rating_tier"""

CATEGORY_BY_PAYMENT_METHOD_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT payment_method, category, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY payment_method, category
ORDER BY payment_method ASC NULLS FIRST, total_revenue DESC NULLS LAST, category ASC NULLS FIRST"""

LOWEST_RATED_BRANCHES_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT branch, city, COUNT(*) AS transaction_count,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_rating
FROM clean GROUP BY branch, city
HAVING COUNT(*) >= 30
ORDER BY avg_rating ASC NULLS FIRST, branch ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 10"""

# ----------------------------------------------------------------------------
# Breakdowns, master-data checks and measures
# ----------------------------------------------------------------------------

BRANCH_MONTHLY_SCORECARD_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT branch, city, strftime(date, '%Y-%m') AS sales_month, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_customer_rating
FROM clean GROUP BY 1, 2, 3
ORDER BY branch ASC NULLS FIRST, city ASC NULLS FIRST, sales_month ASC NULLS FIRST"""

CATEGORY_MONTHLY_TREND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, strftime(date, '%Y-%m') AS sales_month,
       CAST(SUM(quantity) AS DECIMAL(20,3)) AS total_units_sold, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY 1, 2
ORDER BY category ASC NULLS FIRST, sales_month ASC NULLS FIRST"""

CITY_MONTHLY_TREND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT city, strftime(date, '%Y-%m') AS sales_month, COUNT(*) AS transaction_count,
       COUNT(DISTINCT branch) AS branch_count, {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY 1, 2
ORDER BY city ASC NULLS FIRST, sales_month ASC NULLS FIRST"""

BRANCH_MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
m AS (SELECT branch, city, strftime(date, '%Y-%m') AS sales_month, SUM(total_revenue) AS rev
      FROM clean WHERE date IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, LAG(sales_month) OVER w AS prev_month, LAG(rev) OVER w AS prev
      FROM m WINDOW w AS (PARTITION BY branch, city ORDER BY sales_month))
SELECT branch, city, sales_month, {money_sql('rev')} AS total_revenue, prev_month,
       {money_sql('prev')} AS prev_revenue, {ratio_sql('rev - prev', 'prev', 100)} AS change_pct
FROM p ORDER BY branch ASC NULLS FIRST, city ASC NULLS FIRST, sales_month ASC"""

BRANCH_CATEGORY_MIX_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT branch, category, COUNT(*) AS n, SUM(total_revenue) AS rev FROM clean GROUP BY 1, 2),
b AS (SELECT *, SUM(rev) OVER (PARTITION BY branch) AS brev FROM g)
SELECT branch, category, n AS transaction_count, {money_sql('rev')} AS total_revenue,
       {ratio_sql('rev', 'brev', 100)} AS share_pct
FROM b ORDER BY branch ASC NULLS FIRST, total_revenue DESC NULLS LAST, category ASC NULLS FIRST"""

PRICE_BAND_DEMAND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category,
       CASE WHEN unit_price < 5 THEN '0-5' WHEN unit_price < 20 THEN '5-20'
            WHEN unit_price < 50 THEN '20-50' WHEN unit_price < 100 THEN '50-100' ELSE '100+' END
         AS price_band,
       COUNT(*) AS transaction_count, CAST(SUM(quantity) AS DECIMAL(20,3)) AS total_units_sold,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {ratio_sql('SUM(unit_price)', 'COUNT(unit_price)')} AS avg_unit_price
FROM clean GROUP BY 1, 2
ORDER BY category ASC NULLS FIRST, price_band ASC"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, quantity, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY 1, 2
ORDER BY category ASC NULLS FIRST, quantity ASC"""

CITY_BRANCH_REVENUE_ROLLUP_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT level, city, branch, transaction_count, total_revenue FROM (
  SELECT 'branch' AS level, 2 AS o, city, branch, COUNT(*) AS transaction_count,
         {money_sql('SUM(total_revenue)')} AS total_revenue FROM clean GROUP BY city, branch
  UNION ALL
  SELECT 'city', 1, city, NULL, COUNT(*), {money_sql('SUM(total_revenue)')} FROM clean GROUP BY city
  UNION ALL
  SELECT 'total', 0, NULL, NULL, COUNT(*), {money_sql('SUM(total_revenue)')} FROM clean
) r
ORDER BY o ASC, city ASC NULLS FIRST, branch ASC NULLS FIRST"""

HOURLY_DEMAND_PROFILE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT {_HOUR} AS hour, COUNT(*) AS transaction_count,
       CAST(SUM(quantity) AS DECIMAL(20,3)) AS total_units,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_transaction_value
FROM clean GROUP BY 1 ORDER BY hour ASC NULLS FIRST"""

WEEKDAY_BY_TIME_OF_DAY_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT dayname(date) AS day_of_week, {_BAND} AS time_of_day, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue
FROM clean GROUP BY dayname(date), dayofweek(date), 2
ORDER BY dayofweek(date) ASC NULLS FIRST, time_of_day ASC"""

PAYMENT_METHOD_BY_BRANCH_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT branch, payment_method, COUNT(*) AS n, SUM(total_revenue) AS rev FROM clean GROUP BY 1, 2),
b AS (SELECT *, SUM(n) OVER (PARTITION BY branch) AS bn FROM g)
SELECT branch, payment_method, n AS transaction_count,
       {ratio_sql('n', 'bn', 100)} AS pct_of_branch_transactions,
       {ratio_sql('rev', 'n')} AS avg_transaction_value
FROM b ORDER BY branch ASC NULLS FIRST, transaction_count DESC, payment_method ASC NULLS FIRST"""

REGION_PERFORMANCE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT r.region, COUNT(DISTINCT r.branch) AS branch_count, COUNT(*) AS transaction_count,
       {money_sql('SUM(c.total_revenue)')} AS total_revenue,
       {money_sql('SUM(c.profit)')} AS total_profit,
       {ratio_sql('SUM(c.rating)', 'COUNT(c.rating)')} AS avg_customer_rating
FROM clean c LEFT JOIN branch_roster r ON c.branch = r.branch
GROUP BY r.region ORDER BY r.region ASC NULLS FIRST"""

REVENUE_PER_FLOOR_AREA_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT branch, SUM(total_revenue) AS rev FROM clean GROUP BY branch)
SELECT g.branch, r.store_format, r.floor_area_m2, {money_sql('g.rev')} AS total_revenue,
       {ratio_sql('g.rev', 'r.floor_area_m2')} AS revenue_per_m2
FROM g JOIN branch_roster r ON g.branch = r.branch
ORDER BY g.branch"""

BRANCH_CITY_CONFLICTS_SQL = f"""
SELECT r.branch, r.city AS registered_city, e.city AS receipt_city, COUNT(*) AS rows
FROM (SELECT "Branch" AS branch, "City" AS city FROM receipt_export) e
JOIN branch_roster r ON e.branch = r.branch
WHERE e.city IS DISTINCT FROM r.city
GROUP BY 1, 2, 3 ORDER BY branch, receipt_city ASC NULLS FIRST"""

UNREGISTERED_BRANCHES_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT c.branch, COUNT(*) AS rows, {money_sql('SUM(c.total_revenue)')} AS total_revenue
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM branch_roster r WHERE r.branch = c.branch)
GROUP BY c.branch ORDER BY rows DESC, branch ASC NULLS FIRST"""

SALES_AFTER_BRANCH_CLOSURE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT r.branch, r.closed_on, COUNT(*) AS rows, MAX(c.date) AS last_sale_date
FROM clean c JOIN branch_roster r ON c.branch = r.branch
WHERE r.closed_on IS NOT NULL AND c.date > r.closed_on
GROUP BY 1, 2 ORDER BY branch"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
l AS (SELECT strftime(date, '%Y-%m') AS sales_month,
             CAST(received_at AS DATE) - date AS lag FROM clean)
SELECT sales_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag <= 1) AS on_time,
       COUNT(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS late_1w,
       COUNT(*) FILTER (WHERE lag > 7) AS late_more, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1 ORDER BY sales_month ASC NULLS FIRST"""

EXECUTIVE_KPIS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT {money_sql('SUM(total_revenue)')} AS total_revenue, {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_rating,
       COUNT(DISTINCT branch) AS branch_count
FROM clean"""

CLEANING_AUDIT_SQL = f"""
SELECT COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE {_present('unit_price')} IS NOT NULL
                          AND {_present('quantity')} IS NOT NULL) AS rows_kept,
       COUNT(*) FILTER (WHERE {_present('unit_price')} IS NULL
                          OR {_present('quantity')} IS NULL) AS rows_dropped
FROM receipt_export"""

TOTAL_NETWORK_REVENUE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
b AS (SELECT ROUND(SUM(total_revenue), 2) AS t FROM clean GROUP BY branch, city)
SELECT CAST(SUM(t) AS DECIMAL(38,2)) AS total_network_revenue FROM b"""

WEIGHTED_AVG_RATING_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
b AS (SELECT COUNT(*) AS n, {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS r
      FROM clean GROUP BY branch, city)
SELECT {ratio_sql('SUM(COALESCE(r, 0) * n)', 'SUM(n)')} AS weighted_avg_rating FROM b"""

REVENUE_GAP_RATIO_SQL = f"""WITH u AS ({UNDERPERFORMING_BRANCHES_SQL})
SELECT {ratio_sql('SUM(revenue_gap_vs_avg) * COUNT(*)', 'SUM(network_avg_revenue)', 1, 4)}
       AS revenue_gap_ratio FROM u"""

RATING_SPEND_UPLIFT_SQL = f"""WITH t AS ({RATING_VS_SPEND_SQL}),
v AS (SELECT MAX(avg_transaction_value) FILTER (WHERE rating_tier = '3. High (8+)') AS hi,
             MAX(avg_transaction_value) FILTER (WHERE rating_tier = '1. Low (below 6)') AS lo FROM t)
SELECT {ratio_sql('hi - lo', 'lo', 100)} AS rating_spend_uplift FROM v"""

DUPLICATE_RECEIPT_ROWS_SQL = """
SELECT invoice_id, "Branch", "City", category, unit_price, quantity, "date", "time",
       payment_method, rating, profit_margin, COUNT(*) AS copies,
       COUNT(DISTINCT source_file) AS files, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at
FROM receipt_export
GROUP BY ALL HAVING COUNT(*) >= 2
ORDER BY invoice_id, "Branch" NULLS FIRST, "City" NULLS FIRST, category NULLS FIRST,
         unit_price NULLS FIRST, quantity NULLS FIRST, "date" NULLS FIRST, "time" NULLS FIRST,
         payment_method NULLS FIRST, rating NULLS FIRST, profit_margin NULLS FIRST"""

BRANCH_RATING_LEADERS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT branch, city, COUNT(*) AS transaction_count,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_rating
FROM clean GROUP BY branch, city
HAVING COUNT(*) >= 30 AND COUNT(rating) > 0
ORDER BY avg_rating DESC, branch ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 10"""

CATEGORY_WEEKDAY_MIX_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT dayname(date) AS day_of_week, dayofweek(date) AS d, category, COUNT(*) AS n,
             SUM(total_revenue) AS rev FROM clean GROUP BY 1, 2, 3),
w AS (SELECT *, SUM(rev) OVER (PARTITION BY d) AS drev FROM g)
SELECT day_of_week, category, n AS transaction_count, {money_sql('rev')} AS total_revenue,
       {ratio_sql('rev', 'drev', 100)} AS share_pct
FROM w ORDER BY d ASC NULLS FIRST, rev DESC, category ASC NULLS FIRST"""

# The partner export's cleaned rows, as a common table expression named `partner_clean`.
PARTNER_CLEAN_CTE = f"""
partner_clean AS (
  SELECT invoice_id, branch, city, unit_price * quantity AS total_revenue,
         unit_price * quantity * profit_margin AS profit, rating
  FROM (
    SELECT CAST(txn_ref AS BIGINT) AS invoice_id,
           {_present('store')} AS branch,
           {_present('town')} AS city,
           CAST(replace({_present('price')}, '$', '') AS DECIMAL(12,2)) AS unit_price,
           CAST({_present('qty')} AS DECIMAL(10,3)) AS quantity,
           CAST({_present('score')} AS DECIMAL(4,2)) AS rating,
           CAST({_present('margin')} AS DECIMAL(5,4)) AS profit_margin
    FROM partner_export
    WHERE {_present('price')} IS NOT NULL AND {_present('qty')} IS NOT NULL
  ) typed
)"""

PARTNER_BRANCH_PERFORMANCE_SQL = f"""WITH {PARTNER_CLEAN_CTE}
SELECT branch, city, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(total_revenue)', 'COUNT(*)')} AS avg_basket_value,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_customer_rating
FROM partner_clean GROUP BY branch, city
ORDER BY total_revenue DESC NULLS LAST, branch ASC NULLS FIRST, city ASC NULLS FIRST"""

COMBINED_RETAILER_BRANCH_PERFORMANCE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}, {PARTNER_CLEAN_CTE},
both_sources AS (
  SELECT 'own' AS source, branch, city, total_revenue, profit, rating FROM clean
  UNION ALL
  SELECT 'partner', branch, city, total_revenue, profit, rating FROM partner_clean
)
SELECT source, branch, city, COUNT(*) AS transaction_count,
       {money_sql('SUM(total_revenue)')} AS total_revenue,
       {money_sql('SUM(profit)')} AS total_profit,
       {ratio_sql('SUM(rating)', 'COUNT(rating)')} AS avg_customer_rating
FROM both_sources GROUP BY 1, 2, 3
ORDER BY source, total_revenue DESC NULLS LAST, branch ASC NULLS FIRST, city ASC NULLS FIRST"""

MULTI_LINE_BASKETS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
lines AS (SELECT DISTINCT invoice_id, branch, city, category, unit_price, quantity, date, time,
                 payment_method, rating, profit_margin, total_revenue FROM clean)
SELECT invoice_id, branch, date AS sale_date, COUNT(*) AS lines,
       CAST(SUM(quantity) AS DECIMAL(20,3)) AS units,
       {money_sql('SUM(total_revenue)')} AS basket_value,
       COUNT(DISTINCT category) AS categories
FROM lines GROUP BY invoice_id, branch, date
HAVING COUNT(*) >= 2
ORDER BY basket_value DESC, invoice_id, branch ASC NULLS FIRST, sale_date ASC NULLS FIRST"""

CATEGORY_PRICE_TREND_SQL = f"""WITH {CLEAN_RECEIPTS_CTE}
SELECT category, strftime(date, '%Y-%m') AS sales_month, COUNT(*) AS transaction_count,
       CAST(SUM(quantity) AS DECIMAL(20,3)) AS total_units_sold,
       {ratio_sql('SUM(unit_price)', 'COUNT(unit_price)')} AS avg_unit_price,
       {ratio_sql('SUM(total_revenue)', 'SUM(quantity)')} AS revenue_per_unit
FROM clean GROUP BY 1, 2
ORDER BY category ASC NULLS FIRST, sales_month ASC NULLS FIRST"""

BRANCH_COHORT_PERFORMANCE_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
y AS (SELECT branch, year(date) AS sale_year, COUNT(*) AS n, SUM(total_revenue) AS rev
      FROM clean WHERE date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT year(r.opened_on) AS cohort_year, y.sale_year, COUNT(*) AS branches,
             SUM(y.n) AS transaction_count, SUM(y.rev) AS rev
      FROM y JOIN branch_roster r ON y.branch = r.branch GROUP BY 1, 2),
p AS (SELECT *, LAG(rev) OVER (PARTITION BY cohort_year ORDER BY sale_year) AS prev FROM g)
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(sale_year AS INTEGER) AS sale_year,
       branches, CAST(transaction_count AS BIGINT) AS transaction_count,
       {money_sql('rev')} AS total_revenue, {ratio_sql('rev - prev', 'prev', 100)} AS growth_pct
FROM p ORDER BY cohort_year, sale_year"""
