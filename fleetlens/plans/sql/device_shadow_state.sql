-- Latest desired and reported light per device (largest version, then later received, then larger msg_id).
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE starts_with(topic, 'shadow/update/')),
p AS (SELECT *, split_part(topic, '/', 3) AS status FROM m WHERE json_valid(payload) AND left(ltrim(payload), 1) = '{'),
v AS (
  SELECT device_id, 'desired' AS kind, TRY_CAST(json_extract(payload, '$.version') AS BIGINT) AS version, received_at, msg_id,
         CASE WHEN status = 'delta' THEN json_extract_string(payload, '$.state.light')
              ELSE json_extract_string(payload, '$.state.desired.light') END AS value
  FROM p WHERE status IN ('delta', 'accepted')
  UNION ALL
  SELECT device_id, 'reported', TRY_CAST(json_extract(payload, '$.version') AS BIGINT), received_at, msg_id,
         json_extract_string(payload, '$.state.reported.light')
  FROM p WHERE status = 'accepted'
), b AS (
  SELECT device_id, kind, arg_max(value, (version, received_at, msg_id)) AS value, max(version) AS version
  FROM v WHERE version IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
)
SELECT device_id,
  max(value) FILTER (WHERE kind = 'desired') AS desired, max(version) FILTER (WHERE kind = 'desired') AS desired_version,
  max(value) FILTER (WHERE kind = 'reported') AS reported, max(version) FILTER (WHERE kind = 'reported') AS reported_version,
  max(value) FILTER (WHERE kind = 'desired') = max(value) FILTER (WHERE kind = 'reported') AS in_sync
FROM b GROUP BY 1
