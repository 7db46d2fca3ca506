-- Customers of each first month of use who still use the type so many months later.
WITH u AS (
  SELECT DISTINCT customer_id, device_type, date_trunc('month', started_at)::DATE AS month FROM home_usage
  WHERE interaction = 'use' AND seconds > 0
), f AS (SELECT customer_id, device_type, min(month) AS first_month FROM u GROUP BY ALL),
n AS (SELECT device_type, first_month, count(*) AS customers FROM f GROUP BY ALL),
g AS (
  SELECT n.*, k::INT AS months_later FROM n, range(0, 1200) r(k)
  WHERE first_month + to_months(k::INT) <= (SELECT max(month) FROM u)
), r AS (
  SELECT g.device_type, g.first_month, g.months_later, g.customers, count(u.customer_id) AS active
  FROM g JOIN f ON f.device_type = g.device_type AND f.first_month = g.first_month
  LEFT JOIN u ON u.customer_id = f.customer_id AND u.device_type = f.device_type AND u.month = g.first_month + to_months(g.months_later)
  GROUP BY 1, 2, 3, 4
)
SELECT *, active / customers AS retention FROM r
