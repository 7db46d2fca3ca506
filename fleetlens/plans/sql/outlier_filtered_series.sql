-- Hourly vibration per machine after removing PEWMA-flagged readings.
WITH p AS ({{pewma_scores}}),
f AS (SELECT *, (value < mean - 4 * std OR value > mean + 4 * std) AS flag FROM p)
SELECT machine_id, date_trunc('hour', reading_time) AS hour_time,
       avg(CASE WHEN NOT flag THEN value END) AS vibration,
       count(*) FILTER (WHERE NOT flag) AS n_kept, count(*) FILTER (WHERE flag) AS n_dropped
FROM f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT flag) > 0
