-- Per host: distinct listings, rows, active months, median price and superhost share.
WITH v AS (SELECT host_id, id, source_file, host_is_superhost, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings)
SELECT host_id, COUNT(DISTINCT id) AS listings, COUNT(*) AS "rows", COUNT(DISTINCT source_file) AS months,
       QUANTILE_CONT(x, 0.5) AS median_price,
       CASE WHEN COUNT(host_is_superhost) > 0 THEN COUNT(*) FILTER (WHERE host_is_superhost = 't')::DOUBLE / COUNT(host_is_superhost) END AS superhost_share
FROM v GROUP BY host_id
