-- Per error code and component: errors followed by a failure within 24 hours, failures warned of, mean lead time.
WITH e AS (SELECT DISTINCT machine_id, error_time, lower(trim(error_id)) AS error_id FROM error_log),
f AS (SELECT DISTINCT machine_id, failure_time, failure AS component FROM failure_log),
m AS (
  SELECT e.*, f.failure_time, f.component, date_diff('microsecond', error_time, failure_time) / 3.6e9 AS lead
  FROM e JOIN f ON e.machine_id = f.machine_id AND failure_time >= error_time AND failure_time < error_time + INTERVAL 24 HOUR
), led AS (
  SELECT error_id, component, count(*) AS n, avg(lead) AS lead
  FROM (SELECT machine_id, error_time, error_id, component, min(lead) AS lead FROM m GROUP BY ALL) GROUP BY ALL
), warned AS (
  SELECT error_id, component, count(*) AS n
  FROM (SELECT DISTINCT machine_id, failure_time, component, error_id FROM m) GROUP BY ALL
), codes AS (SELECT error_id, count(*) AS n FROM e GROUP BY ALL), parts AS (SELECT component, count(*) AS n FROM f GROUP BY ALL)
SELECT error_id, component, codes.n AS n_errors, coalesce(led.n, 0) AS n_followed, coalesce(led.n, 0) / codes.n AS precision,
  parts.n AS n_failures, coalesce(warned.n, 0) AS n_warned, coalesce(warned.n, 0) / parts.n AS recall, led.lead AS mean_lead_hours
FROM codes CROSS JOIN parts LEFT JOIN led USING (error_id, component) LEFT JOIN warned USING (error_id, component)
