-- The labelled 3-hourly feature table from the five logs.
WITH t AS (
  SELECT DISTINCT machine_id, reading_time, received_at,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), h AS (
  SELECT machine_id, date_trunc('hour', reading_time) AS hr, avg(volt) AS volt, avg(rotate) AS rotate,
         avg(pressure) AS pressure, avg(vibration) AS vibration
  FROM t GROUP BY 1, 2
), w AS (
  SELECT machine_id, hr + INTERVAL 1 HOUR AS label_time,
    CASE WHEN count(volt) OVER w3 = 3 THEN avg(volt) OVER w3 END AS volt_mean_3h,
    CASE WHEN count(rotate) OVER w3 = 3 THEN avg(rotate) OVER w3 END AS rotate_mean_3h,
    CASE WHEN count(pressure) OVER w3 = 3 THEN avg(pressure) OVER w3 END AS pressure_mean_3h,
    CASE WHEN count(vibration) OVER w3 = 3 THEN avg(vibration) OVER w3 END AS vibration_mean_3h,
    CASE WHEN count(volt) OVER w3 = 3 THEN stddev_samp(volt) OVER w3 END AS volt_sd_3h,
    CASE WHEN count(rotate) OVER w3 = 3 THEN stddev_samp(rotate) OVER w3 END AS rotate_sd_3h,
    CASE WHEN count(pressure) OVER w3 = 3 THEN stddev_samp(pressure) OVER w3 END AS pressure_sd_3h,
    CASE WHEN count(vibration) OVER w3 = 3 THEN stddev_samp(vibration) OVER w3 END AS vibration_sd_3h,
    CASE WHEN count(volt) OVER w24 = 24 THEN avg(volt) OVER w24 END AS volt_mean_24h,
    CASE WHEN count(rotate) OVER w24 = 24 THEN avg(rotate) OVER w24 END AS rotate_mean_24h,
    CASE WHEN count(pressure) OVER w24 = 24 THEN avg(pressure) OVER w24 END AS pressure_mean_24h,
    CASE WHEN count(vibration) OVER w24 = 24 THEN avg(vibration) OVER w24 END AS vibration_mean_24h,
    CASE WHEN count(volt) OVER w24 = 24 THEN stddev_samp(volt) OVER w24 END AS volt_std_24h,
    CASE WHEN count(rotate) OVER w24 = 24 THEN stddev_samp(rotate) OVER w24 END AS rotate_std_24h,
    CASE WHEN count(pressure) OVER w24 = 24 THEN stddev_samp(pressure) OVER w24 END AS pressure_std_24h,
    CASE WHEN count(vibration) OVER w24 = 24 THEN stddev_samp(vibration) OVER w24 END AS vibration_std_24h
  FROM h
  WINDOW w3 AS (PARTITION BY machine_id ORDER BY hr RANGE BETWEEN INTERVAL 2 HOURS PRECEDING AND CURRENT ROW),
         w24 AS (PARTITION BY machine_id ORDER BY hr RANGE BETWEEN INTERVAL 25 HOURS PRECEDING AND INTERVAL 2 HOURS PRECEDING)
), f AS (
  SELECT * FROM w
  WHERE hour(label_time) % 3 = 0
    AND volt_mean_3h IS NOT NULL AND rotate_mean_3h IS NOT NULL AND pressure_mean_3h IS NOT NULL AND vibration_mean_3h IS NOT NULL
    AND volt_sd_3h IS NOT NULL AND rotate_sd_3h IS NOT NULL AND pressure_sd_3h IS NOT NULL AND vibration_sd_3h IS NOT NULL
    AND volt_mean_24h IS NOT NULL AND rotate_mean_24h IS NOT NULL AND pressure_mean_24h IS NOT NULL AND vibration_mean_24h IS NOT NULL
    AND volt_std_24h IS NOT NULL AND rotate_std_24h IS NOT NULL AND pressure_std_24h IS NOT NULL AND vibration_std_24h IS NOT NULL
), er AS (
  SELECT machine_id, lower(trim(error_id)) AS code,
         time_bucket(INTERVAL 1 HOUR, error_time + INTERVAL 30 MINUTE) AS eh
  FROM (SELECT DISTINCT error_time, machine_id, error_id FROM error_log)
), ec AS (
  SELECT f.machine_id, f.label_time,
    count(*) FILTER (WHERE er.code = 'error1') AS error1_count,
    count(*) FILTER (WHERE er.code = 'error2') AS error2_count,
    count(*) FILTER (WHERE er.code = 'error3') AS error3_count,
    count(*) FILTER (WHERE er.code = 'error4') AS error4_count,
    count(*) FILTER (WHERE er.code = 'error5') AS error5_count
  FROM f JOIN er ON er.machine_id = f.machine_id
   AND er.eh >= f.label_time - INTERVAL 26 HOUR AND er.eh <= f.label_time - INTERVAL 3 HOUR
  GROUP BY 1, 2
), ma AS (
  SELECT f.machine_id, f.label_time,
    max(m.maint_time) FILTER (WHERE m.comp = 'comp1') AS m1, max(m.maint_time) FILTER (WHERE m.comp = 'comp2') AS m2,
    max(m.maint_time) FILTER (WHERE m.comp = 'comp3') AS m3, max(m.maint_time) FILTER (WHERE m.comp = 'comp4') AS m4
  FROM f JOIN maint_log m ON m.machine_id = f.machine_id AND m.maint_time <= f.label_time
  GROUP BY 1, 2
), fl AS (
  SELECT f.machine_id, f.label_time, first(x.failure ORDER BY x.failure_time, x.failure) AS failure
  FROM f JOIN failure_log x ON x.machine_id = f.machine_id
   AND x.failure_time >= f.label_time AND x.failure_time < f.label_time + INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT f.machine_id, f.label_time,
  f.volt_mean_3h, f.rotate_mean_3h, f.pressure_mean_3h, f.vibration_mean_3h,
  f.volt_sd_3h, f.rotate_sd_3h, f.pressure_sd_3h, f.vibration_sd_3h,
  f.volt_mean_24h, f.rotate_mean_24h, f.pressure_mean_24h, f.vibration_mean_24h,
  f.volt_std_24h, f.rotate_std_24h, f.pressure_std_24h, f.vibration_std_24h,
  coalesce(ec.error1_count, 0) AS error1_count, coalesce(ec.error2_count, 0) AS error2_count,
  coalesce(ec.error3_count, 0) AS error3_count, coalesce(ec.error4_count, 0) AS error4_count,
  coalesce(ec.error5_count, 0) AS error5_count,
  (epoch_us(f.label_time) - epoch_us(ma.m1)) / 86400000000.0 AS comp1_age,
  (epoch_us(f.label_time) - epoch_us(ma.m2)) / 86400000000.0 AS comp2_age,
  (epoch_us(f.label_time) - epoch_us(ma.m3)) / 86400000000.0 AS comp3_age,
  (epoch_us(f.label_time) - epoch_us(ma.m4)) / 86400000000.0 AS comp4_age,
  mc.model, mc.age, coalesce(fl.failure, 'none') AS failure
FROM f
LEFT JOIN ec USING (machine_id, label_time)
LEFT JOIN ma USING (machine_id, label_time)
LEFT JOIN fl USING (machine_id, label_time)
LEFT JOIN machines mc ON mc.machine_id = f.machine_id
