-- Lifetimes of training engines, normal fit and density at 61 histogram edges.
WITH life AS (SELECT unit_id, CAST(max(cycle) AS DOUBLE) AS life FROM engine_cycles WHERE run_set = 'train' GROUP BY 1),
s AS (SELECT count(*) AS n, avg(life) AS mu, stddev_pop(life) AS sigma, min(life) AS lo, max(life) AS hi FROM life),
b AS (SELECT CAST(least(floor((life - s.lo) / ((s.hi - s.lo) / 60)), 59) AS INTEGER) AS i, count(*) AS c
      FROM life, s WHERE s.hi > s.lo GROUP BY 1),
e AS (SELECT CAST(r.i AS INTEGER) AS edge_index, s.lo + r.i * (s.hi - s.lo) / 60 AS edge, s.mu, s.sigma
      FROM range(0, 61) r(i), s WHERE s.hi > s.lo)
SELECT e.edge_index, e.edge, CASE WHEN e.edge_index < 60 THEN coalesce(b.c, 0) END AS count,
       CASE WHEN e.sigma > 0 THEN exp(-0.5 * ((e.edge - e.mu) / e.sigma) * ((e.edge - e.mu) / e.sigma)) / (e.sigma * sqrt(2 * pi())) END AS density,
       e.mu, e.sigma
FROM e LEFT JOIN b ON b.i = e.edge_index
UNION ALL
SELECT 0, s.lo, s.n, NULL, s.mu, s.sigma FROM s WHERE s.hi = s.lo
