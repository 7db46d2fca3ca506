-- Lives of installed components; a replacement within 24 hours of a failure is its repair.
WITH f AS (SELECT DISTINCT machine_id, failure AS component, failure_time AS t FROM failure_log),
m AS (SELECT DISTINCT machine_id, comp AS component, maint_time AS t FROM maint_log),
i AS (
  SELECT *, true AS failed FROM f
  UNION ALL
  SELECT *, false FROM m WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.machine_id = m.machine_id AND f.component = m.component
    AND f.t BETWEEN m.t - INTERVAL 24 HOUR AND m.t + INTERVAL 24 HOUR)
), fin AS (SELECT max(t) AS t FROM (SELECT t FROM f UNION ALL SELECT t FROM m))
SELECT machine_id, component, t AS installed_at, coalesce(lead(failed) OVER w, false) AS failed, lead(t) OVER w IS NULL AS running,
  date_diff('microsecond', t, coalesce(lead(t) OVER w, (SELECT t FROM fin))) // 86400000000 AS age_days
FROM i WINDOW w AS (PARTITION BY machine_id, component ORDER BY t)
