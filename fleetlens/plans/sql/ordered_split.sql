-- Positions per station in time order, split 60/20/20 at floor(n * f).
WITH c AS ({{air_quality_clean}}),
p AS (SELECT station_id, time, row_number() OVER (PARTITION BY station_id ORDER BY time) - 1 AS position,
             count(*) OVER (PARTITION BY station_id) AS n FROM c)
SELECT station_id, time, CAST(position AS BIGINT) AS position,
  CASE WHEN position < floor(n * 0.6) THEN 'train' WHEN position < floor(n * 0.8) THEN 'validation' ELSE 'test' END AS split
FROM p
