-- Stacked listing rows holding a null, with how many columns are null.
WITH stacked AS (
  SELECT id, source_file, host_is_superhost, host_listings_count, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, amenities, price, extra_people, minimum_nights, instant_bookable, cancellation_policy, is_business_travel_ready,
         year(d)::INTEGER AS ano, month(d)::INTEGER AS mes
  FROM (SELECT *, CASE WHEN regexp_matches(last_scraped, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(last_scraped, '%Y-%m-%d') END AS d FROM listings) l),
n AS (SELECT *, ((id IS NULL)::INTEGER + (source_file IS NULL)::INTEGER + (host_is_superhost IS NULL)::INTEGER + (host_listings_count IS NULL)::INTEGER + (latitude IS NULL)::INTEGER + (longitude IS NULL)::INTEGER + (property_type IS NULL)::INTEGER + (room_type IS NULL)::INTEGER + (accommodates IS NULL)::INTEGER + (bathrooms IS NULL)::INTEGER + (bedrooms IS NULL)::INTEGER + (beds IS NULL)::INTEGER + (bed_type IS NULL)::INTEGER + (amenities IS NULL)::INTEGER + (price IS NULL)::INTEGER + (extra_people IS NULL)::INTEGER + (minimum_nights IS NULL)::INTEGER + (instant_bookable IS NULL)::INTEGER + (cancellation_policy IS NULL)::INTEGER + (is_business_travel_ready IS NULL)::INTEGER + (ano IS NULL)::INTEGER + (mes IS NULL)::INTEGER)::INTEGER AS null_columns FROM stacked)
SELECT * FROM n WHERE null_columns >= 1
