-- Longest series of consecutive PEWMA-flagged readings per machine, with their peak deviation.
WITH p AS ({{pewma_scores}}),
f AS (
  SELECT *, value - mean AS d, row_index - row_number() OVER (PARTITION BY machine_id ORDER BY row_index) AS run
  FROM p WHERE value < mean - 4 * std OR value > mean + 4 * std
), r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, run ORDER BY abs(d) DESC, row_index) AS place FROM f
)
SELECT machine_id, min(reading_time) AS start_time, max(reading_time) AS end_time, count(*) AS n_readings,
  max(reading_time) FILTER (place = 1) AS peak_time, max(d) FILTER (place = 1) AS peak_deviation
FROM r GROUP BY machine_id, run
