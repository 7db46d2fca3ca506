-- Nearest fixed centre per customer on seconds of use per month (all months / 12).
WITH p AS ({{usage_profile}}),
c AS (SELECT customer_id, sum(thermostat_s) / 12 AS t, sum(lighting_s) / 12 AS l,
             sum(camera_s) / 12 AS c, sum(door_lock_s) / 12 AS d FROM p GROUP BY 1),
ctr AS (SELECT * FROM (VALUES ('A', 3000.0, 3000.0, 600.0, 600.0), ('B', 1000.0, 1000.0, 6000.0, 800.0),
                              ('C', 800.0, 1200.0, 1500.0, 5000.0)) v(segment, ct, cl, cc, cd)),
d AS (SELECT customer_id, segment,
        (t - ct) * (t - ct) + (l - cl) * (l - cl) + (c - cc) * (c - cc) + (d - cd) * (d - cd) AS sq
      FROM c, ctr)
SELECT customer_id, first(segment ORDER BY sq, segment) AS segment, sqrt(min(sq)) AS distance
FROM d GROUP BY 1
