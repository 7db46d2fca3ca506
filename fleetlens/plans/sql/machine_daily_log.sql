-- One row per machine and day with any reading, error, replacement or failure.
WITH r AS (
  SELECT machine_id, CAST(reading_time AS DATE) AS day, count(*) AS n, avg(volt) AS volt, avg(rotate) AS rotate,
    avg(pressure) AS pressure, avg(vibration) AS vibration
  FROM ({{clean_telemetry}}) GROUP BY ALL
), e AS (
  SELECT machine_id, CAST(error_time AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT machine_id, error_time, lower(trim(error_id)) FROM error_log) GROUP BY ALL
), m AS (SELECT machine_id, CAST(maint_time AS DATE) AS day, list_sort(list(DISTINCT comp)) AS names FROM maint_log GROUP BY ALL),
f AS (SELECT machine_id, CAST(failure_time AS DATE) AS day, list_sort(list(DISTINCT failure)) AS names FROM failure_log GROUP BY ALL),
d AS (SELECT machine_id, day FROM r UNION SELECT machine_id, day FROM e UNION SELECT machine_id, day FROM m UNION SELECT machine_id, day FROM f)
SELECT d.machine_id, d.day, coalesce(r.n, 0) AS n_readings, volt, rotate, pressure, vibration, coalesce(e.n, 0) AS n_errors,
  coalesce(m.names, []) AS replaced, coalesce(f.names, []) AS failed, model, age
FROM d LEFT JOIN r USING (machine_id, day) LEFT JOIN e USING (machine_id, day) LEFT JOIN m USING (machine_id, day)
  LEFT JOIN f USING (machine_id, day) LEFT JOIN machines USING (machine_id)
