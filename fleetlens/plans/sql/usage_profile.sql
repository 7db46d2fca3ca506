-- Seconds of use per customer, calendar month and device type.
WITH u AS (SELECT DISTINCT * FROM home_usage),
f AS (SELECT * FROM u WHERE interaction = 'use' AND seconds IS NOT NULL AND seconds > 0)
SELECT customer_id, CAST(date_trunc('month', started_at) AS DATE) AS month,
  coalesce(sum(seconds) FILTER (WHERE device_type = 'thermostat'), 0.0) AS thermostat_s,
  coalesce(sum(seconds) FILTER (WHERE device_type = 'lighting'), 0.0) AS lighting_s,
  coalesce(sum(seconds) FILTER (WHERE device_type = 'camera'), 0.0) AS camera_s,
  coalesce(sum(seconds) FILTER (WHERE device_type = 'door_lock'), 0.0) AS door_lock_s,
  coalesce(sum(seconds) FILTER (WHERE device_type = 'thermostat'), 0.0)
  + coalesce(sum(seconds) FILTER (WHERE device_type = 'lighting'), 0.0)
  + coalesce(sum(seconds) FILTER (WHERE device_type = 'camera'), 0.0)
  + coalesce(sum(seconds) FILTER (WHERE device_type = 'door_lock'), 0.0) AS total_s
FROM f GROUP BY 1, 2
