-- Measures of abnormal runs outside 1.5 interquartile ranges around the quartiles of normal runs.
WITH d AS (SELECT DISTINCT ON (run_id) * FROM drill_runs),
q AS (
  SELECT quantile_cont(avg_pressure, [0.25, 0.75]) AS p, quantile_cont(avg_motor, [0.25, 0.75]) AS m,
    quantile_cont(avg_spindle, [0.25, 0.75]) AS s, quantile_cont(duration, [0.25, 0.75]) AS t
  FROM d WHERE has_anomaly = 0
)
SELECT run_id, rig_id,
  avg_pressure > p[2] + 1.5 * (p[2] - p[1]) AS pressure_high, avg_pressure < p[1] - 1.5 * (p[2] - p[1]) AS pressure_low,
  avg_motor > m[2] + 1.5 * (m[2] - m[1]) AS motor_high, avg_motor < m[1] - 1.5 * (m[2] - m[1]) AS motor_low,
  avg_spindle > s[2] + 1.5 * (s[2] - s[1]) AS spindle_high, avg_spindle < s[1] - 1.5 * (s[2] - s[1]) AS spindle_low,
  duration > t[2] + 1.5 * (t[2] - t[1]) AS duration_too_long, duration < t[1] - 1.5 * (t[2] - t[1]) AS duration_too_short
FROM d, q WHERE has_anomaly = 1
