-- Stacked listing rows that fail a parse rule, with the first failing rule.
WITH stacked AS (
  SELECT id, source_file, host_is_superhost, host_listings_count, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, amenities, price, extra_people, minimum_nights, instant_bookable, cancellation_policy, is_business_travel_ready,
         year(d)::INTEGER AS ano, month(d)::INTEGER AS mes
  FROM (SELECT *, CASE WHEN regexp_matches(last_scraped, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(last_scraped, '%Y-%m-%d') END AS d FROM listings) l),
r AS (
  SELECT id, source_file,
    CASE WHEN ano IS NULL THEN 'bad_date'
         WHEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) IS NULL THEN 'bad_price'
         WHEN TRY_CAST(replace(replace(extra_people, '$', ''), ',', '') AS DOUBLE) IS NULL THEN 'bad_extra_people'
         WHEN TRY_CAST(host_listings_count AS DOUBLE) IS NULL THEN 'bad_listings_count'
         WHEN (host_is_superhost IS NOT NULL AND host_is_superhost NOT IN ('t', 'f'))
           OR (instant_bookable IS NOT NULL AND instant_bookable NOT IN ('t', 'f'))
           OR (is_business_travel_ready IS NOT NULL AND is_business_travel_ready NOT IN ('t', 'f')) THEN 'bad_flag'
    END AS reason
  FROM stacked)
SELECT * FROM r WHERE reason IS NOT NULL
