-- Moves between fixed-centre segments across consecutive calendar months.
WITH p AS ({{usage_profile}}),
ctr AS (SELECT * FROM (VALUES ('A', 3000.0, 3000.0, 600.0, 600.0), ('B', 1000.0, 1000.0, 6000.0, 800.0),
                              ('C', 800.0, 1200.0, 1500.0, 5000.0)) v(segment, ct, cl, cc, cd)),
d AS (SELECT customer_id, month, segment,
        (thermostat_s - ct) * (thermostat_s - ct) + (lighting_s - cl) * (lighting_s - cl)
        + (camera_s - cc) * (camera_s - cc) + (door_lock_s - cd) * (door_lock_s - cd) AS sq
      FROM p, ctr),
s AS (SELECT customer_id, month, first(segment ORDER BY sq, segment) AS seg FROM d GROUP BY 1, 2),
l AS (SELECT *, lag(month) OVER w AS prev_month, lag(seg) OVER w AS from_segment FROM s
      WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT month, from_segment, seg AS to_segment, count(*) AS customers
FROM l WHERE prev_month IS NOT NULL AND prev_month + INTERVAL 1 MONTH = month
GROUP BY 1, 2, 3
