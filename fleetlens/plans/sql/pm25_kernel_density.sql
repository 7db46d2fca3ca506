-- Gaussian kernel density of pm25 on 1000 grid points, bandwidth s * n^(-1/5).
WITH v AS (SELECT pm25 AS v FROM air_quality WHERE pm25 IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT i, (s.lo - (s.hi - s.lo) / 2) + i * ((s.hi - s.lo) * 2 / 999) AS x, s.sd * pow(s.n, -0.2) AS h, s.n
      FROM range(0, 1000) r(i), s)
SELECT CAST(g.i AS INTEGER) AS i, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (sqrt(2 * pi()) * g.h * g.n) AS density
FROM g, v GROUP BY g.i, g.x, g.h, g.n
