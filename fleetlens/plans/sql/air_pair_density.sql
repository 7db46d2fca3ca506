-- Joint 10-bin counts for each pair of air-quality columns.
WITH s AS (SELECT min(pm25) a0, max(pm25) b0, min(dewp) a1, max(dewp) b1, min(temp) a2, max(temp) b2,
                  min(pres) a3, max(pres) b3, min(iws) a4, max(iws) b4 FROM air_quality),
b AS (SELECT
  CASE WHEN b0 = a0 THEN 0 ELSE least(floor(10 * (pm25 - a0) / (b0 - a0)), 9) END AS x0,
  CASE WHEN b1 = a1 THEN 0 ELSE least(floor(10 * (dewp - a1) / (b1 - a1)), 9) END AS x1,
  CASE WHEN b2 = a2 THEN 0 ELSE least(floor(10 * (temp - a2) / (b2 - a2)), 9) END AS x2,
  CASE WHEN b3 = a3 THEN 0 ELSE least(floor(10 * (pres - a3) / (b3 - a3)), 9) END AS x3,
  CASE WHEN b4 = a4 THEN 0 ELSE least(floor(10 * (iws - a4) / (b4 - a4)), 9) END AS x4,
  pm25 IS NOT NULL AS n0, dewp IS NOT NULL AS n1, temp IS NOT NULL AS n2, pres IS NOT NULL AS n3, iws IS NOT NULL AS n4
  FROM air_quality, s),
p AS (
  SELECT 'pm25' AS col_a, 'dewp' AS col_b, x0 AS bin_a, x1 AS bin_b FROM b WHERE n0 AND n1 UNION ALL
  SELECT 'pm25', 'temp', x0, x2 FROM b WHERE n0 AND n2 UNION ALL
  SELECT 'pm25', 'pres', x0, x3 FROM b WHERE n0 AND n3 UNION ALL
  SELECT 'pm25', 'iws', x0, x4 FROM b WHERE n0 AND n4 UNION ALL
  SELECT 'dewp', 'temp', x1, x2 FROM b WHERE n1 AND n2 UNION ALL
  SELECT 'dewp', 'pres', x1, x3 FROM b WHERE n1 AND n3 UNION ALL
  SELECT 'dewp', 'iws', x1, x4 FROM b WHERE n1 AND n4 UNION ALL
  SELECT 'temp', 'pres', x2, x3 FROM b WHERE n2 AND n3 UNION ALL
  SELECT 'temp', 'iws', x2, x4 FROM b WHERE n2 AND n4 UNION ALL
  SELECT 'pres', 'iws', x3, x4 FROM b WHERE n3 AND n4
)
SELECT col_a, col_b, CAST(bin_a AS INTEGER) AS bin_a, CAST(bin_b AS INTEGER) AS bin_b, count(*) AS count
FROM p GROUP BY ALL
