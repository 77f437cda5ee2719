-- The kept listing columns with year and month of the scrape date.
WITH stacked AS (
  SELECT id, source_file, host_is_superhost, host_listings_count, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, amenities, price, extra_people, minimum_nights, instant_bookable, cancellation_policy, is_business_travel_ready,
         year(d)::INTEGER AS ano, month(d)::INTEGER AS mes
  FROM (SELECT *, CASE WHEN regexp_matches(last_scraped, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(last_scraped, '%Y-%m-%d') END AS d FROM listings) l)
SELECT * FROM stacked
