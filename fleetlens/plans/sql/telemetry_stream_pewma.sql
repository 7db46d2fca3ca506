-- PEWMA scores with the four-standard-deviation flag.
WITH p AS ({{pewma_scores}})
SELECT machine_id, reading_time, value, mean, std, (value < mean - 4 * std OR value > mean + 4 * std) AS flag FROM p
