-- Per-sensor count, mean, sample std, min, interpolated quartiles, max and nulls (NaN is null).
WITH t AS (
  SELECT CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), l AS (
  SELECT 'volt' AS "column", volt AS value FROM t UNION ALL
  SELECT 'rotate', rotate FROM t UNION ALL
  SELECT 'pressure', pressure FROM t UNION ALL
  SELECT 'vibration', vibration FROM t
)
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max,
       count(*) - count(value) AS nulls
FROM l GROUP BY "column"
