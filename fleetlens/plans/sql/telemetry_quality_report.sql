-- Per machine: span, coverage, gaps, exact repeats, re-sent readings, late arrivals and missing values.
WITH t AS (
  SELECT machine_id, reading_time, received_at,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, rotate, pressure, vibration
  FROM telemetry
), p AS (
  SELECT machine_id, reading_time, count(*) AS rows,
    count(DISTINCT (volt, rotate, pressure, vibration, received_at)) AS distinct_rows,
    count(DISTINCT (volt, rotate, pressure, vibration)) AS distinct_values,
    count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(reading_time)) / 3600000000.0 > 1.0) AS late_rows,
    max((epoch_us(received_at) - epoch_us(reading_time)) / 3600000000.0) AS max_delay,
    sum((volt IS NULL)::INT + (rotate IS NULL)::INT + (pressure IS NULL)::INT + (vibration IS NULL)::INT) AS missing_values
  FROM t GROUP BY 1, 2
)
SELECT machine_id, min(reading_time) AS first_reading, max(reading_time) AS last_reading, sum(rows) AS rows,
  count(*) AS distinct_times, sum(rows - distinct_rows) AS exact_repeats,
  count(*) FILTER (WHERE distinct_values > 1) AS resent_times, sum(late_rows) AS late_rows,
  max(max_delay) AS max_delay_hours, sum(missing_values) AS missing_values,
  count(DISTINCT floor(epoch(reading_time) / 3600)) AS hours_covered,
  CAST(max(floor(epoch(reading_time) / 3600)) - min(floor(epoch(reading_time) / 3600)) + 1 AS BIGINT)
    - count(DISTINCT floor(epoch(reading_time) / 3600)) AS missing_hours
FROM p GROUP BY 1
