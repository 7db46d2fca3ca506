-- Clean readings: NaN as null, all-null rows set aside, latest received wins,
-- then the smallest sensor values (nulls last); n_copies counts every row with the pair.
WITH t AS (
  SELECT machine_id, reading_time, received_at,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), c AS (
  SELECT *, count(*) OVER (PARTITION BY machine_id, reading_time) AS n_copies FROM t
), v AS (
  SELECT * FROM c
  WHERE NOT (volt IS NULL AND rotate IS NULL AND pressure IS NULL AND vibration IS NULL)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, reading_time
            ORDER BY received_at DESC, volt ASC NULLS LAST, rotate ASC NULLS LAST,
                     pressure ASC NULLS LAST, vibration ASC NULLS LAST) AS rn
  FROM v
)
SELECT machine_id, reading_time, volt, rotate, pressure, vibration, received_at, n_copies
FROM r WHERE rn = 1
