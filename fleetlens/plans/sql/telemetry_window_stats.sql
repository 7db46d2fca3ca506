-- Tumbling 3-hour and sliding 24-hour (every 3 hours) sensor statistics per machine.
WITH t AS (
  SELECT DISTINCT machine_id, reading_time, received_at,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), b AS (SELECT *, time_bucket(INTERVAL 3 HOUR, reading_time) AS b3 FROM t),
w AS (
  SELECT *, 3 AS width_hours, b3 AS window_start FROM b
  UNION ALL
  SELECT b.*, 24, b.b3 - k * INTERVAL 3 HOUR FROM b, range(0, 8) r(k)
)
SELECT machine_id, CAST(width_hours AS INTEGER) AS width_hours, window_start,
  window_start + width_hours * INTERVAL 1 HOUR AS window_end, count(*) AS n,
  avg(volt) AS volt_mean, stddev_samp(volt) AS volt_std, avg(rotate) AS rotate_mean, stddev_samp(rotate) AS rotate_std,
  avg(pressure) AS pressure_mean, stddev_samp(pressure) AS pressure_std,
  avg(vibration) AS vibration_mean, stddev_samp(vibration) AS vibration_std
FROM w GROUP BY machine_id, width_hours, window_start
