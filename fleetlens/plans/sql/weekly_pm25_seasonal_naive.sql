-- Weekly (Monday) mean pm25 per station, first 4 weeks dropped, y[n-52]^2 / y[n-104].
WITH d AS (SELECT DISTINCT * FROM air_quality),
t AS (SELECT station_id, pm25, make_timestamp(year, month, day, hour, 0, 0.0) AS ts FROM d WHERE pm25 IS NOT NULL),
w AS (SELECT station_id, CAST(date_trunc('week', ts) AS TIMESTAMP) AS week_start, avg(pm25) AS actual FROM t GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY week_start) - 1 AS pos0 FROM w),
q AS (SELECT station_id, week_start, actual, pos0 - 4 AS position FROM p WHERE pos0 >= 4),
l AS (SELECT *, lag(actual, 52) OVER w AS lag52, lag(actual, 104) OVER w AS lag104 FROM q
      WINDOW w AS (PARTITION BY station_id ORDER BY position))
SELECT station_id, week_start, CAST(position AS BIGINT) AS position, actual, lag52, lag104,
       CASE WHEN lag104 <> 0 THEN lag52 * lag52 / lag104 END AS forecast
FROM l
