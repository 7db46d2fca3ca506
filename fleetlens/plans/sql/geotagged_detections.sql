-- Each detection with the latest TPV fix of its device at or before it (larger msg_id on ties).
WITH d AS ({{camera_detections}}),
g AS (
  SELECT msg_id AS fix_msg_id, device_id,
    CAST(replace(replace(json_extract_string(payload, '$.time'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS fix_time,
    TRY_CAST(json_extract(payload, '$.lat') AS DOUBLE) AS lat, TRY_CAST(json_extract(payload, '$.lon') AS DOUBLE) AS lon
  FROM (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE topic = 'gps')
  WHERE json_valid(payload) AND left(ltrim(payload), 1) = '{' AND json_extract_string(payload, '$.class') = 'TPV'
), f AS (SELECT * FROM g WHERE lat IS NOT NULL AND lon IS NOT NULL AND fix_time IS NOT NULL),
j AS (
  SELECT d.*, arg_max(struct_pack(lat := f.lat, lon := f.lon, t := f.fix_time), (f.fix_time, f.fix_msg_id)) AS best
  FROM d LEFT JOIN f ON f.device_id = d.device_id AND f.fix_time <= d.detected_at
  GROUP BY ALL
)
SELECT msg_id, device_id, detected_at, label, score, best.lat AS lat, best.lon AS lon, best.t AS fix_time FROM j
