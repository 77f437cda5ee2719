-- Rows, total and mean price per 0.01-degree cell, with the cell's mean position.
WITH v AS (SELECT latitude, longitude, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings)
SELECT FLOOR(latitude / 0.01)::BIGINT AS cell_lat, FLOOR(longitude / 0.01)::BIGINT AS cell_lon,
       COUNT(*) AS "rows", SUM(x) AS price_sum, AVG(x) AS price_mean, AVG(latitude) AS mean_lat, AVG(longitude) AS mean_lon
FROM v WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND x IS NOT NULL
GROUP BY 1, 2
