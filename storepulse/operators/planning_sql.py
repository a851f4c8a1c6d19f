"""Conformed sales rows, and the views of members and planning, stated in plain SQL for DuckDB.

As in `reports_sql`, this text is independent of the Spark code, so that tests can compare the two.
"""

from __future__ import annotations

from storepulse.functions.labels import AFTERNOON, EVENING, MORNING
from storepulse.operators.reports_sql import CLEAN_RECEIPTS_CTE, money_sql, ratio_sql


def _standards(column: str) -> str:
    """CTE with the standard spelling of each label of a column."""
    return f"""std_{column} AS (
  SELECT lower(spelling) AS label, first(spelling ORDER BY n DESC, spelling) AS standard
  FROM (SELECT trim(nfc_normalize({column}), ' ') AS spelling, COUNT(*) AS n FROM clean WHERE {column} IS NOT NULL GROUP BY 1)
  WHERE spelling <> '' GROUP BY 1)"""


_LABELS = ("branch", "city", "category", "payment_method")
_REPLACED = ", ".join(f"std_{c}.standard AS {c}" for c in _LABELS)
_JOINS = "\n".join(f"  LEFT JOIN std_{c} ON std_{c}.label = lower(trim(nfc_normalize(clean.{c}), ' '))" for c in _LABELS)

# The cleaned rows with one spelling per label, as a common table expression named `conformed`.
CONFORMED_CTE = f"""{CLEAN_RECEIPTS_CTE},
{", ".join(_standards(c) for c in _LABELS)},
conformed AS (
  SELECT clean.* REPLACE ({_REPLACED})
  FROM clean
{_JOINS})"""

CONFORM_SALES_LABELS_SQL = f"WITH {CONFORMED_CTE}\nSELECT * FROM conformed"

PUBLISH_SALES_STAR_SCHEMA_SQL = f"""WITH {CONFORMED_CTE}
SELECT invoice_id, c.branch, c.city, region, store_format, category, payment_method, date,
       strftime(date, '%Y-%m'), dayname(date), unit_price, quantity, rating, total_revenue, profit
FROM conformed c LEFT JOIN branch_roster r ON r.branch = c.branch"""

INVENTORY_REORDER_PLAN_SQL = f"""WITH {CONFORMED_CTE},
last_day AS (SELECT MAX(date) AS d FROM conformed),
weekly AS (
  SELECT branch, category, (d - date) // 7 AS week, SUM(quantity) AS units
  FROM conformed, last_day WHERE d - date < 364 GROUP BY ALL),
calendar AS (
  SELECT g.branch, g.category, w.week, COALESCE(ANY_VALUE(units), 0) AS units
  FROM (SELECT DISTINCT branch, category FROM weekly) g CROSS JOIN range(52) w(week)
  LEFT JOIN weekly ON weekly.week = w.week AND weekly.branch IS NOT DISTINCT FROM g.branch
    AND weekly.category IS NOT DISTINCT FROM g.category
  GROUP BY g.branch, g.category, w.week),
stats AS (SELECT branch, category, AVG(units) AS mean, STDDEV_SAMP(units) AS deviation FROM calendar GROUP BY ALL)
SELECT branch, category, mean, deviation, 1.645 * deviation * sqrt(2), 2 * mean + 1.645 * deviation * sqrt(2)
FROM stats ORDER BY branch NULLS FIRST, category NULLS FIRST"""

_HOUR = "TRY_CAST(regexp_extract(time, '^([0-9]+)', 1) AS INTEGER)"

STAFFING_BY_OPEN_HOURS_SQL = f"""WITH {CONFORMED_CTE},
dated AS (
  SELECT c.*, CASE WHEN {_HOUR} < 12 THEN 1 WHEN {_HOUR} < 17 THEN 2 ELSE 3 END AS band
  FROM conformed c SEMI JOIN branch_hours h ON h.branch = c.branch WHERE date IS NOT NULL),
bands(band, label, low, high) AS (VALUES (1, '{MORNING}', 0, 12), (2, '{AFTERNOON}', 12, 17), (3, '{EVENING}', 17, 24)),
days AS (
  SELECT d.branch, d.date, CASE WHEN dayname(date) = 'Sunday' THEN sunday_opens ELSE opens END AS o,
         CASE WHEN dayname(date) = 'Sunday' THEN sunday_closes ELSE closes END AS c
  FROM (SELECT DISTINCT branch, date FROM dated) d JOIN branch_hours h ON h.branch = d.branch),
open_hours AS (
  SELECT branch, band, label,
         SUM(CASE WHEN o < c AND o < high AND c > low THEN (CASE WHEN c < high THEN c ELSE high END) - (CASE WHEN o > low THEN o ELSE low END) ELSE 0 END) AS h
  FROM days CROSS JOIN bands GROUP BY ALL),
sums AS (SELECT branch, band, COUNT(*) AS n, SUM(total_revenue) AS r FROM dated GROUP BY ALL),
both_ AS (SELECT o.branch, label, COALESCE(n, 0) AS n, COALESCE(r, 0) AS r, h FROM open_hours o LEFT JOIN sums s ON s.branch = o.branch AND s.band = o.band)
SELECT branch, label, n, {money_sql("r")}, CAST(h AS BIGINT), {ratio_sql("n", "h", scale=4)}, {ratio_sql("r", "h", scale=4)}
FROM both_ ORDER BY branch, label"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
g AS (SELECT strftime(date, '%Y-%m') AS s, strftime(received_at, '%Y-%m') AS l, COUNT(*) AS n, SUM(total_revenue) AS r FROM clean GROUP BY ALL),
k AS (
  SELECT a.s, a.l, a.n, a.r, SUM(b.r) FILTER (WHERE b.l < a.l) AS earlier, SUM(b.r) FILTER (WHERE b.l <= a.l) AS known, SUM(b.r) AS final
  FROM g a JOIN g b ON a.s IS NOT DISTINCT FROM b.s GROUP BY ALL)
SELECT s, l, n, {money_sql("r")}, {money_sql("known")}, {ratio_sql("r", "earlier", 100)}, {ratio_sql("known", "final", 100)}
FROM k ORDER BY s NULLS FIRST, l"""

_MEMBER_ROWS = "SELECT member_id, c.* FROM {} c JOIN loyalty_scans l ON l.invoice_id = c.invoice_id"

MEMBER_VALUE_SCORES_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
m AS (
  SELECT member_id, MAX(date) AS last_day, COUNT(DISTINCT date) AS days, SUM(total_revenue) AS r
  FROM ({_MEMBER_ROWS.format("clean")}) WHERE date IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, COUNT(*) OVER () AS all_members, RANK() OVER (ORDER BY last_day) - 1 AS a, RANK() OVER (ORDER BY days) - 1 AS b, RANK() OVER (ORDER BY r) - 1 AS c
  FROM m)
SELECT member_id, last_day, days, {money_sql("r")}, 1 + 5 * a // all_members, 1 + 5 * b // all_members, 1 + 5 * c // all_members
FROM ranked"""

MEMBER_RETENTION_COHORTS_SQL = f"""WITH {CLEAN_RECEIPTS_CTE},
m AS (
  SELECT member_id, 12 * year(date) + month(date) AS month, SUM(total_revenue) AS r
  FROM ({_MEMBER_ROWS.format("clean")}) WHERE date IS NOT NULL GROUP BY ALL),
f AS (SELECT member_id, MIN(month) AS start FROM m GROUP BY 1),
sizes AS (SELECT start, COUNT(*) AS n FROM f GROUP BY 1),
g AS (SELECT start, month - start AS since, COUNT(*) AS active, SUM(r) AS r FROM m JOIN f USING (member_id) GROUP BY ALL)
SELECT printf('%04d-%02d', (start - 1) // 12, (start - 1) % 12 + 1), CAST(since AS INTEGER), n, active, {ratio_sql("active", "n", 100)}, {money_sql("r")}
FROM g JOIN sizes USING (start) ORDER BY 1, 2"""

MEMBER_CATEGORY_AFFINITY_SQL = f"""WITH {CONFORMED_CTE},
m AS (SELECT DISTINCT member_id, category FROM ({_MEMBER_ROWS.format("conformed")}) WHERE category IS NOT NULL),
n AS (SELECT category, COUNT(*) AS n FROM m GROUP BY 1),
everyone AS (SELECT COUNT(DISTINCT member_id) AS m FROM m),
p AS (SELECT a.category AS a, b.category AS b, COUNT(*) AS n FROM m a JOIN m b ON a.member_id = b.member_id AND a.category < b.category GROUP BY ALL),
s AS (SELECT a, b, na.n AS na, nb.n AS nb, p.n AS nab, p.n * m AS x, na.n * nb.n AS y FROM p JOIN n na ON na.category = a JOIN n nb ON nb.category = b, everyone)
SELECT a, b, na, nb, nab, {ratio_sql("nab", "na", 100)}, {ratio_sql("nab", "nb", 100)}, {ratio_sql("x", "y", scale=4)}
FROM s ORDER BY a, b"""
