-- Min-max scaled drilling measures over one row per run.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM drill_runs),
s AS (SELECT min(avg_pressure) a0, max(avg_pressure) b0, min(avg_motor) a1, max(avg_motor) b1,
             min(avg_spindle) a2, max(avg_spindle) b2, min(duration) a3, max(duration) b3 FROM r)
SELECT run_id, has_anomaly,
  CASE WHEN b0 = a0 THEN CASE WHEN avg_pressure IS NOT NULL THEN 0.0 END ELSE (avg_pressure - a0) / (b0 - a0) END AS avg_pressure,
  CASE WHEN b1 = a1 THEN CASE WHEN avg_motor IS NOT NULL THEN 0.0 END ELSE (avg_motor - a1) / (b1 - a1) END AS avg_motor,
  CASE WHEN b2 = a2 THEN CASE WHEN avg_spindle IS NOT NULL THEN 0.0 END ELSE (avg_spindle - a2) / (b2 - a2) END AS avg_spindle,
  CASE WHEN b3 = a3 THEN CASE WHEN duration IS NOT NULL THEN 0.0 END ELSE (duration - a3) / (b3 - a3) END AS duration
FROM r, s
