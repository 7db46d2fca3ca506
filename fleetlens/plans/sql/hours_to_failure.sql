-- Whole hours from each clean reading to the first boundary strictly after it.
WITH clean AS ({{clean_telemetry}}),
iv AS ({{failure_intervals}})
SELECT c.machine_id, c.reading_time, c.volt, c.rotate, c.pressure, c.vibration,
       CAST(floor((epoch_us(iv.interval_end) - epoch_us(c.reading_time)) / 3600000000.0) AS BIGINT) AS hours_to_failure,
       iv.censored
FROM clean c JOIN iv ON c.machine_id = iv.machine_id
 AND c.reading_time >= iv.interval_start AND c.reading_time < iv.interval_end
