-- Intervals between observation start, distinct failure times strictly inside, and observation end.
WITH b AS (
  SELECT machine_id, min(reading_time) AS s, max(reading_time) AS e FROM telemetry GROUP BY 1
), pts AS (
  SELECT machine_id, s AS p, e FROM b
  UNION SELECT machine_id, e AS p, e FROM b
  UNION SELECT f.machine_id, f.failure_time AS p, b.e FROM failure_log f JOIN b USING (machine_id)
        WHERE f.failure_time > b.s AND f.failure_time < b.e
), iv AS (
  SELECT machine_id, p AS interval_start, lead(p) OVER (PARTITION BY machine_id ORDER BY p) AS interval_end, e
  FROM pts
)
SELECT machine_id, interval_start, interval_end,
       CAST(floor((epoch_us(interval_end) - epoch_us(interval_start)) / 3600000000.0) AS BIGINT) AS hours,
       interval_end = e AS censored
FROM iv WHERE interval_end IS NOT NULL AND interval_end > interval_start
