-- Each failure class repeated floor(largest / own count) times.
WITH f AS ({{failure_features}}),
c AS (SELECT failure, count(*) AS n FROM f GROUP BY 1),
k AS (SELECT failure, CAST(floor((SELECT max(n) FROM c) / n) AS INTEGER) AS k FROM c)
SELECT f.machine_id, f.label_time, f.failure, CAST(g.copy AS INTEGER) AS copy
FROM f JOIN k USING (failure), LATERAL (SELECT unnest(generate_series(1, k.k)) AS copy) g
