-- Cleaned hourly series: one row per (station, time), first 24 times dropped, pollution nulls as 0.
WITH d AS (SELECT DISTINCT * FROM air_quality),
t AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0.0) AS time FROM d),
b AS (SELECT station_id, time, arg_min(struct_pack(pm25 := pm25, dewp := dewp, temp := temp, pres := pres, cbwd := cbwd,
             iws := iws, snow_hours := snow_hours, rain_hours := rain_hours), row_no) AS r
      FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY time) AS rk FROM b),
v AS (SELECT list_sort(list(DISTINCT cbwd)) AS vocab FROM air_quality WHERE cbwd IS NOT NULL)
SELECT station_id, time, coalesce(r.r.pm25, 0.0) AS pollution, r.r.dewp AS dew, r.r.temp AS temp,
       r.r.pres AS press, CAST(list_position(v.vocab, r.r.cbwd) - 1 AS BIGINT) AS wind_dir,
       r.r.iws AS wind_spd, r.r.snow_hours AS snow, r.r.rain_hours AS rain
FROM r, v WHERE rk > 24
