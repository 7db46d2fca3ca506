-- Camera detections with label, score and time, one per msg_id.
SELECT msg_id, device_id,
  CAST(replace(replace(json_extract_string(payload, '$.time'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS detected_at,
  json_extract_string(payload, '$.label') AS label, TRY_CAST(json_extract(payload, '$.score') AS DOUBLE) AS score
FROM (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE topic = 'detect')
WHERE json_valid(payload) AND left(ltrim(payload), 1) = '{'
  AND json_extract_string(payload, '$.label') IS NOT NULL AND json_extract(payload, '$.score') IS NOT NULL
  AND json_extract_string(payload, '$.time') IS NOT NULL
