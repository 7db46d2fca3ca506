-- Previous row's eight variables against the current pollution, per station.
WITH c AS ({{air_quality_clean}}),
l AS (SELECT station_id, time, pollution,
        lag(pollution) OVER w AS var1_t1, lag(dew) OVER w AS var2_t1, lag(temp) OVER w AS var3_t1,
        lag(press) OVER w AS var4_t1, CAST(lag(wind_dir) OVER w AS DOUBLE) AS var5_t1, lag(wind_spd) OVER w AS var6_t1,
        lag(snow) OVER w AS var7_t1, lag(rain) OVER w AS var8_t1,
        row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY station_id ORDER BY time))
SELECT station_id, time, var1_t1, var2_t1, var3_t1, var4_t1, var5_t1, var6_t1, var7_t1, var8_t1, pollution AS target
FROM l WHERE rn > 1
