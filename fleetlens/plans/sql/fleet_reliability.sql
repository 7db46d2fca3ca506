-- Mean time between failures by model and component; null stands for all.
WITH o AS (
  SELECT machine_id, model, min(reading_time) AS a, max(reading_time) AS b FROM telemetry JOIN machines USING (machine_id) GROUP BY ALL
), f AS (
  SELECT DISTINCT machine_id, model, failure_time, failure AS component FROM failure_log JOIN o USING (machine_id)
  WHERE failure_time > a AND failure_time < b
), models AS (SELECT DISTINCT model FROM o UNION ALL SELECT NULL),
components AS (SELECT DISTINCT component FROM f UNION ALL SELECT NULL),
r AS (
  SELECT m.model, c.component,
    (SELECT count(*) FROM o WHERE m.model IS NULL OR o.model = m.model) AS machines,
    (SELECT sum(date_diff('microsecond', a, b)) / 3.6e9 FROM o WHERE m.model IS NULL OR o.model = m.model) AS observed_hours,
    (SELECT count(DISTINCT (machine_id, failure_time)) FROM f
     WHERE (m.model IS NULL OR f.model = m.model) AND (c.component IS NULL OR f.component = c.component)) AS failures
  FROM models m CROSS JOIN components c
)
SELECT *, CASE WHEN failures > 0 THEN observed_hours / failures END AS mtbf_hours FROM r
