-- Large or expensive whole-home listings with a stay class.
WITH v AS (SELECT *, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_value FROM listings)
SELECT id, source_file, price_value, accommodates, room_type,
       CASE WHEN minimum_nights >= 30 THEN 'long' ELSE 'short' END AS stay_class
FROM v WHERE COALESCE((price_value > 500 AND room_type = 'Entire home/apt') OR accommodates >= 8, FALSE)
