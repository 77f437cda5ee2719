-- One-hot vocabulary of the cleaned listing categories with row counts.
WITH stacked AS (
  SELECT id, source_file, host_is_superhost, host_listings_count, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, amenities, price, extra_people, minimum_nights, instant_bookable, cancellation_policy, is_business_travel_ready,
         year(d)::INTEGER AS ano, month(d)::INTEGER AS mes
  FROM (SELECT *, CASE WHEN regexp_matches(last_scraped, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(last_scraped, '%Y-%m-%d') END AS d FROM listings) l),
sp AS (SELECT (COUNT(*) - COUNT(id)) > 300000 AS s_id, (COUNT(*) - COUNT(source_file)) > 300000 AS s_source_file, (COUNT(*) - COUNT(host_is_superhost)) > 300000 AS s_host_is_superhost, (COUNT(*) - COUNT(host_listings_count)) > 300000 AS s_host_listings_count, (COUNT(*) - COUNT(latitude)) > 300000 AS s_latitude, (COUNT(*) - COUNT(longitude)) > 300000 AS s_longitude, (COUNT(*) - COUNT(property_type)) > 300000 AS s_property_type, (COUNT(*) - COUNT(room_type)) > 300000 AS s_room_type, (COUNT(*) - COUNT(accommodates)) > 300000 AS s_accommodates, (COUNT(*) - COUNT(bathrooms)) > 300000 AS s_bathrooms, (COUNT(*) - COUNT(bedrooms)) > 300000 AS s_bedrooms, (COUNT(*) - COUNT(beds)) > 300000 AS s_beds, (COUNT(*) - COUNT(bed_type)) > 300000 AS s_bed_type, (COUNT(*) - COUNT(amenities)) > 300000 AS s_amenities, (COUNT(*) - COUNT(price)) > 300000 AS s_price, (COUNT(*) - COUNT(extra_people)) > 300000 AS s_extra_people, (COUNT(*) - COUNT(minimum_nights)) > 300000 AS s_minimum_nights, (COUNT(*) - COUNT(instant_bookable)) > 300000 AS s_instant_bookable, (COUNT(*) - COUNT(cancellation_policy)) > 300000 AS s_cancellation_policy, (COUNT(*) - COUNT(is_business_travel_ready)) > 300000 AS s_is_business_travel_ready, (COUNT(*) - COUNT(ano)) > 300000 AS s_ano, (COUNT(*) - COUNT(mes)) > 300000 AS s_mes FROM stacked),
typed AS (
  SELECT CASE WHEN s_id THEN NULL ELSE id END AS id, CASE WHEN s_source_file THEN NULL ELSE source_file END AS source_file, CASE WHEN s_host_is_superhost THEN NULL ELSE host_is_superhost END AS host_is_superhost, CASE WHEN s_latitude THEN NULL ELSE latitude END AS latitude, CASE WHEN s_longitude THEN NULL ELSE longitude END AS longitude, CASE WHEN s_property_type THEN NULL ELSE property_type END AS property_type, CASE WHEN s_room_type THEN NULL ELSE room_type END AS room_type, CASE WHEN s_accommodates THEN NULL ELSE accommodates END AS accommodates, CASE WHEN s_bathrooms THEN NULL ELSE bathrooms END AS bathrooms, CASE WHEN s_bedrooms THEN NULL ELSE bedrooms END AS bedrooms, CASE WHEN s_beds THEN NULL ELSE beds END AS beds, CASE WHEN s_bed_type THEN NULL ELSE bed_type END AS bed_type, CASE WHEN s_amenities THEN NULL ELSE amenities END AS amenities, CASE WHEN s_minimum_nights THEN NULL ELSE minimum_nights END AS minimum_nights, CASE WHEN s_instant_bookable THEN NULL ELSE instant_bookable END AS instant_bookable, CASE WHEN s_cancellation_policy THEN NULL ELSE cancellation_policy END AS cancellation_policy, CASE WHEN s_is_business_travel_ready THEN NULL ELSE is_business_travel_ready END AS is_business_travel_ready, CASE WHEN s_ano THEN NULL ELSE ano END AS ano, CASE WHEN s_mes THEN NULL ELSE mes END AS mes, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price, TRY_CAST(replace(replace(extra_people, '$', ''), ',', '') AS DOUBLE) AS extra_people, TRY_CAST(TRUNC(TRY_CAST(host_listings_count AS DOUBLE)) AS BIGINT) AS host_listings_count
  FROM stacked, sp WHERE (id IS NOT NULL OR s_id) AND (source_file IS NOT NULL OR s_source_file) AND (host_is_superhost IS NOT NULL OR s_host_is_superhost) AND (host_listings_count IS NOT NULL OR s_host_listings_count) AND (latitude IS NOT NULL OR s_latitude) AND (longitude IS NOT NULL OR s_longitude) AND (property_type IS NOT NULL OR s_property_type) AND (room_type IS NOT NULL OR s_room_type) AND (accommodates IS NOT NULL OR s_accommodates) AND (bathrooms IS NOT NULL OR s_bathrooms) AND (bedrooms IS NOT NULL OR s_bedrooms) AND (beds IS NOT NULL OR s_beds) AND (bed_type IS NOT NULL OR s_bed_type) AND (amenities IS NOT NULL OR s_amenities) AND (price IS NOT NULL OR s_price) AND (extra_people IS NOT NULL OR s_extra_people) AND (minimum_nights IS NOT NULL OR s_minimum_nights) AND (instant_bookable IS NOT NULL OR s_instant_bookable) AND (cancellation_policy IS NOT NULL OR s_cancellation_policy) AND (is_business_travel_ready IS NOT NULL OR s_is_business_travel_ready) AND (ano IS NOT NULL OR s_ano) AND (mes IS NOT NULL OR s_mes)),
parsed AS (SELECT * FROM typed WHERE price IS NOT NULL AND extra_people IS NOT NULL AND host_listings_count IS NOT NULL),
f1 AS (SELECT 1 AS step, 'price' AS "column", QUANTILE_CONT(price::DOUBLE, 0.25) AS q1, QUANTILE_CONT(price::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM parsed),
k1 AS (SELECT parsed.* FROM parsed, f1 WHERE price >= q1 - 1.5 * (q3 - q1) AND price <= q3 + 1.5 * (q3 - q1)),
f2 AS (SELECT 2 AS step, 'extra_people' AS "column", QUANTILE_CONT(extra_people::DOUBLE, 0.25) AS q1, QUANTILE_CONT(extra_people::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k1),
k2 AS (SELECT k1.* FROM k1, f2 WHERE extra_people >= q1 - 1.5 * (q3 - q1) AND extra_people <= q3 + 1.5 * (q3 - q1)),
f3 AS (SELECT 3 AS step, 'host_listings_count' AS "column", QUANTILE_CONT(host_listings_count::DOUBLE, 0.25) AS q1, QUANTILE_CONT(host_listings_count::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k2),
k3 AS (SELECT k2.* FROM k2, f3 WHERE host_listings_count >= q1 - 1.5 * (q3 - q1) AND host_listings_count <= q3 + 1.5 * (q3 - q1)),
f4 AS (SELECT 4 AS step, 'accommodates' AS "column", QUANTILE_CONT(accommodates::DOUBLE, 0.25) AS q1, QUANTILE_CONT(accommodates::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k3),
k4 AS (SELECT k3.* FROM k3, f4 WHERE accommodates >= q1 - 1.5 * (q3 - q1) AND accommodates <= q3 + 1.5 * (q3 - q1)),
f5 AS (SELECT 5 AS step, 'bathrooms' AS "column", QUANTILE_CONT(bathrooms::DOUBLE, 0.25) AS q1, QUANTILE_CONT(bathrooms::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k4),
k5 AS (SELECT k4.* FROM k4, f5 WHERE bathrooms >= q1 - 1.5 * (q3 - q1) AND bathrooms <= q3 + 1.5 * (q3 - q1)),
f6 AS (SELECT 6 AS step, 'bedrooms' AS "column", QUANTILE_CONT(bedrooms::DOUBLE, 0.25) AS q1, QUANTILE_CONT(bedrooms::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k5),
k6 AS (SELECT k5.* FROM k5, f6 WHERE bedrooms >= q1 - 1.5 * (q3 - q1) AND bedrooms <= q3 + 1.5 * (q3 - q1)),
f7 AS (SELECT 7 AS step, 'beds' AS "column", QUANTILE_CONT(beds::DOUBLE, 0.25) AS q1, QUANTILE_CONT(beds::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k6),
k7 AS (SELECT k6.* FROM k6, f7 WHERE beds >= q1 - 1.5 * (q3 - q1) AND beds <= q3 + 1.5 * (q3 - q1)),
f8 AS (SELECT 8 AS step, 'minimum_nights' AS "column", QUANTILE_CONT(minimum_nights::DOUBLE, 0.25) AS q1, QUANTILE_CONT(minimum_nights::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM k7),
k8 AS (SELECT k7.* FROM k7, f8 WHERE minimum_nights >= q1 - 1.5 * (q3 - q1) AND minimum_nights <= q3 + 1.5 * (q3 - q1)),
pt AS (SELECT property_type AS level, COUNT(*) >= 2000 AS kept FROM k8 GROUP BY 1),
bt AS (SELECT bed_type AS level, COUNT(*) >= 9000 AS kept FROM k8 GROUP BY 1),
cp AS (SELECT cancellation_policy AS level, COUNT(*) >= 10000 AS kept FROM k8 GROUP BY 1),
col AS (
  SELECT k8.* REPLACE (
           CASE WHEN pt.kept OR k8.property_type IS NULL THEN k8.property_type ELSE 'Outros' END AS property_type,
           CASE WHEN bt.kept OR k8.bed_type IS NULL THEN k8.bed_type ELSE 'Outros tipos de Cama' END AS bed_type,
           CASE WHEN cp.kept OR k8.cancellation_policy IS NULL THEN k8.cancellation_policy ELSE 'strict' END AS cancellation_policy),
         (length(amenities) - length(replace(amenities, ',', '')) + 1)::BIGINT AS n_amenities
  FROM k8
  LEFT JOIN pt ON k8.property_type IS NOT DISTINCT FROM pt.level
  LEFT JOIN bt ON k8.bed_type IS NOT DISTINCT FROM bt.level
  LEFT JOIN cp ON k8.cancellation_policy IS NOT DISTINCT FROM cp.level),
f9 AS (SELECT 9 AS step, 'n_amenities' AS "column", QUANTILE_CONT(n_amenities::DOUBLE, 0.25) AS q1, QUANTILE_CONT(n_amenities::DOUBLE, 0.75) AS q3, COUNT(*) AS rows_in FROM col),
k9 AS (SELECT col.* FROM col, f9 WHERE n_amenities >= q1 - 1.5 * (q3 - q1) AND n_amenities <= q3 + 1.5 * (q3 - q1)),
feat AS (SELECT id, source_file, price, CASE WHEN host_is_superhost = 't' THEN 1 WHEN host_is_superhost = 'f' THEN 0 END::INTEGER AS host_is_superhost, host_listings_count, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, extra_people, minimum_nights, CASE WHEN instant_bookable = 't' THEN 1 WHEN instant_bookable = 'f' THEN 0 END::INTEGER AS instant_bookable, cancellation_policy, CASE WHEN is_business_travel_ready = 't' THEN 1 WHEN is_business_travel_ready = 'f' THEN 0 END::INTEGER AS is_business_travel_ready, ano, mes, n_amenities FROM k9),
lv AS (
  SELECT 'property_type' AS "column", property_type AS level, COUNT(*) AS "rows" FROM feat GROUP BY 2
  UNION ALL SELECT 'room_type', room_type, COUNT(*) FROM feat GROUP BY 2
  UNION ALL SELECT 'bed_type', bed_type, COUNT(*) FROM feat GROUP BY 2
  UNION ALL SELECT 'cancellation_policy', cancellation_policy, COUNT(*) FROM feat GROUP BY 2)
SELECT "column", level, "column" || '_' || level AS indicator,
       (ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY encode(level)) - 1)::INTEGER AS position, "rows"
FROM lv
