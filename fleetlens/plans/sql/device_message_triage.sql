-- Shadow updates per distinct msg_id: status from the topic (malformed when not a JSON object), version, code, light.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE starts_with(topic, 'shadow/update/')),
p AS (SELECT *, json_valid(payload) AND left(ltrim(payload), 1) = '{' AS ok FROM m)
SELECT msg_id, device_id, received_at,
  CASE WHEN ok THEN split_part(topic, '/', 3) ELSE 'malformed' END AS status,
  CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.version') AS BIGINT) END AS version,
  CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.code') AS BIGINT) END AS code,
  CASE WHEN ok AND split_part(topic, '/', 3) = 'delta' THEN json_extract_string(payload, '$.state.light')
       WHEN ok AND split_part(topic, '/', 3) = 'accepted' THEN json_extract_string(payload, '$.state.desired.light') END AS light
FROM p
