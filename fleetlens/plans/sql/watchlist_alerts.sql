-- One alert per watchlist detection.
WITH m AS ({{watchlist_matches}})
SELECT msg_id, device_id, detected_at, label, term FROM m
