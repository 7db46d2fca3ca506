-- Error of the weekly seasonal naive forecast per station.
WITH f AS ({{weekly_pm25_seasonal_naive}})
SELECT station_id, count(*) AS n, avg((actual - forecast) * (actual - forecast)) AS mse,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse, avg(abs(actual - forecast)) AS mae,
       median(CASE WHEN actual <> 0 THEN abs(actual - forecast) / actual END) AS mdape
FROM f WHERE forecast IS NOT NULL GROUP BY 1
