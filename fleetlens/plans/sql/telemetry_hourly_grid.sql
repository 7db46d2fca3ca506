-- Hourly means on a gap-free grid per machine, each sensor filled forward.
WITH t AS (
  SELECT DISTINCT machine_id, reading_time, received_at,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), h AS (
  SELECT machine_id, date_trunc('hour', reading_time) AS hour_time,
         avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure,
         avg(vibration) AS vibration, count(*) AS n_readings
  FROM t GROUP BY 1, 2
), b AS (
  SELECT machine_id, min(hour_time) AS lo, max(hour_time) AS hi FROM h GROUP BY 1
), g AS (
  SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_time FROM b
), j AS (
  SELECT g.machine_id, g.hour_time, h.volt, h.rotate, h.pressure, h.vibration,
         coalesce(h.n_readings, 0) AS n_readings
  FROM g LEFT JOIN h USING (machine_id, hour_time)
)
SELECT machine_id, hour_time,
  last_value(volt IGNORE NULLS) OVER w AS volt,
  last_value(rotate IGNORE NULLS) OVER w AS rotate,
  last_value(pressure IGNORE NULLS) OVER w AS pressure,
  last_value(vibration IGNORE NULLS) OVER w AS vibration,
  n_readings
FROM j
WINDOW w AS (PARTITION BY machine_id ORDER BY hour_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
