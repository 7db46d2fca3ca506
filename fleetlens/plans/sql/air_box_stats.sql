-- Box-plot numbers of each numeric air-quality column.
WITH l AS (
  SELECT 'pm25' AS col, pm25 AS v FROM air_quality UNION ALL SELECT 'dewp', dewp FROM air_quality UNION ALL
  SELECT 'temp', temp FROM air_quality UNION ALL SELECT 'pres', pres FROM air_quality UNION ALL
  SELECT 'iws', iws FROM air_quality UNION ALL SELECT 'snow_hours', snow_hours FROM air_quality UNION ALL
  SELECT 'rain_hours', rain_hours FROM air_quality
), q AS (
  SELECT col, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM l WHERE v IS NOT NULL GROUP BY 1
), w AS (
  SELECT q.*, q3 - q1 AS iqr,
    (SELECT min(v) FROM l WHERE l.col = q.col AND v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
    (SELECT max(v) FROM l WHERE l.col = q.col AND v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q
)
SELECT col AS "column", n, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT count(*) FROM l WHERE l.col = w.col AND (v < w.lower_whisker OR v > w.upper_whisker)) AS n_outliers
FROM w
