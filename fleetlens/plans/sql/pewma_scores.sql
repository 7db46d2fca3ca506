-- PEWMA of each machine's clean vibration readings as a recursive query over row positions.
WITH RECURSIVE clean AS ({{clean_telemetry}}),
src AS (
  SELECT machine_id, reading_time, vibration AS x,
         row_number() OVER (PARTITION BY machine_id ORDER BY reading_time) - 1 AS i
  FROM clean WHERE vibration IS NOT NULL
),
rec AS (
  SELECT machine_id, reading_time, i, x, x AS mean, CAST(0.0 AS DOUBLE) AS var FROM src WHERE i = 0
  UNION ALL
  SELECT s.machine_id, s.reading_time, s.i, s.x,
    r.mean + (1 - (CASE WHEN r.i <= 20 THEN 1 - 1.0 / (r.i + 1)
        ELSE 0.99 * (1 - 0.5 * (CASE WHEN r.var > 0 THEN exp(-0.5 * (s.x - r.mean) * (s.x - r.mean) / r.var) / sqrt(2 * pi()) ELSE 0 END)) END)) * (s.x - r.mean),
    (CASE WHEN r.i <= 20 THEN 1 - 1.0 / (r.i + 1)
        ELSE 0.99 * (1 - 0.5 * (CASE WHEN r.var > 0 THEN exp(-0.5 * (s.x - r.mean) * (s.x - r.mean) / r.var) / sqrt(2 * pi()) ELSE 0 END)) END)
    * (r.var + (1 - (CASE WHEN r.i <= 20 THEN 1 - 1.0 / (r.i + 1)
        ELSE 0.99 * (1 - 0.5 * (CASE WHEN r.var > 0 THEN exp(-0.5 * (s.x - r.mean) * (s.x - r.mean) / r.var) / sqrt(2 * pi()) ELSE 0 END)) END)) * (s.x - r.mean) * (s.x - r.mean))
  FROM rec r JOIN src s ON s.machine_id = r.machine_id AND s.i = r.i + 1
)
SELECT machine_id, reading_time, CAST(i AS BIGINT) AS row_index, x AS value, mean, var, sqrt(var) AS std
FROM rec
