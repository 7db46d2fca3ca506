-- Each light command with the first report of that light before the device's next command.
WITH x AS (
  SELECT t.*, CASE WHEN status = 'accepted' THEN json_extract_string(payload, '$.state.reported.light') END AS reported,
    TRY_CAST(json_extract(payload, '$.timestamp') AS BIGINT) AS sent
  FROM ({{device_message_triage}}) t JOIN (SELECT DISTINCT ON (msg_id) msg_id, payload FROM device_messages) USING (msg_id)
  WHERE status IN ('delta', 'accepted') AND version IS NOT NULL
), c AS (SELECT * FROM x WHERE status = 'delta' AND light IS NOT NULL),
n AS (SELECT c.*, (SELECT min(version) FROM c o WHERE o.device_id = c.device_id AND o.version > c.version) AS following FROM c),
a AS (
  SELECT n.msg_id, x.version, x.sent, row_number() OVER (PARTITION BY n.msg_id ORDER BY x.version, x.msg_id) AS place
  FROM n JOIN x ON x.device_id = n.device_id AND x.reported = n.light AND x.version > n.version
    AND (following IS NULL OR x.version < following)
)
SELECT n.msg_id, device_id, n.version, light,
  CASE WHEN a.msg_id IS NOT NULL THEN 'confirmed' WHEN following IS NOT NULL THEN 'replaced' ELSE 'waiting' END AS outcome,
  a.version AS answer_version, a.sent - n.sent AS seconds
FROM n LEFT JOIN a ON a.msg_id = n.msg_id AND place = 1
