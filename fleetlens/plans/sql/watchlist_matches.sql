-- Detections whose label contains a watchlist term (case-sensitive), first term in list order.
WITH d AS ({{camera_detections}})
SELECT msg_id, device_id, detected_at, label, score,
  CASE WHEN contains(label, 'truck') THEN 'truck' WHEN contains(label, 'van') THEN 'van'
       WHEN contains(label, 'fire engine') THEN 'fire engine' END AS term
FROM d WHERE contains(label, 'truck') OR contains(label, 'van') OR contains(label, 'fire engine')
