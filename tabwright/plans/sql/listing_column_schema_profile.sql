-- Per listing column: position, type, rows, non-null values and logical bytes.
SELECT 'id' AS "column", 0 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(id) AS non_null, 8 * COUNT(id) AS logical_bytes FROM listings
UNION ALL
SELECT 'source_file' AS "column", 1 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(source_file) AS non_null, COALESCE(SUM(octet_length(encode(source_file))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'last_scraped' AS "column", 2 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(last_scraped) AS non_null, COALESCE(SUM(octet_length(encode(last_scraped))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'host_id' AS "column", 3 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(host_id) AS non_null, 8 * COUNT(host_id) AS logical_bytes FROM listings
UNION ALL
SELECT 'host_is_superhost' AS "column", 4 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(host_is_superhost) AS non_null, COALESCE(SUM(octet_length(encode(host_is_superhost))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'host_listings_count' AS "column", 5 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(host_listings_count) AS non_null, COALESCE(SUM(octet_length(encode(host_listings_count))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'host_total_listings_count' AS "column", 6 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(host_total_listings_count) AS non_null, COALESCE(SUM(octet_length(encode(host_total_listings_count))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'latitude' AS "column", 7 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(latitude) AS non_null, 8 * COUNT(latitude) AS logical_bytes FROM listings
UNION ALL
SELECT 'longitude' AS "column", 8 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(longitude) AS non_null, 8 * COUNT(longitude) AS logical_bytes FROM listings
UNION ALL
SELECT 'property_type' AS "column", 9 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(property_type) AS non_null, COALESCE(SUM(octet_length(encode(property_type))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'room_type' AS "column", 10 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(room_type) AS non_null, COALESCE(SUM(octet_length(encode(room_type))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'accommodates' AS "column", 11 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(accommodates) AS non_null, 8 * COUNT(accommodates) AS logical_bytes FROM listings
UNION ALL
SELECT 'bathrooms' AS "column", 12 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(bathrooms) AS non_null, 8 * COUNT(bathrooms) AS logical_bytes FROM listings
UNION ALL
SELECT 'bedrooms' AS "column", 13 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(bedrooms) AS non_null, 8 * COUNT(bedrooms) AS logical_bytes FROM listings
UNION ALL
SELECT 'beds' AS "column", 14 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(beds) AS non_null, 8 * COUNT(beds) AS logical_bytes FROM listings
UNION ALL
SELECT 'bed_type' AS "column", 15 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(bed_type) AS non_null, COALESCE(SUM(octet_length(encode(bed_type))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'amenities' AS "column", 16 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(amenities) AS non_null, COALESCE(SUM(octet_length(encode(amenities))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'square_feet' AS "column", 17 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(square_feet) AS non_null, 8 * COUNT(square_feet) AS logical_bytes FROM listings
UNION ALL
SELECT 'price' AS "column", 18 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(price) AS non_null, COALESCE(SUM(octet_length(encode(price))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'weekly_price' AS "column", 19 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(weekly_price) AS non_null, COALESCE(SUM(octet_length(encode(weekly_price))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'security_deposit' AS "column", 20 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(security_deposit) AS non_null, COALESCE(SUM(octet_length(encode(security_deposit))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'cleaning_fee' AS "column", 21 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(cleaning_fee) AS non_null, COALESCE(SUM(octet_length(encode(cleaning_fee))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'guests_included' AS "column", 22 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(guests_included) AS non_null, 8 * COUNT(guests_included) AS logical_bytes FROM listings
UNION ALL
SELECT 'extra_people' AS "column", 23 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(extra_people) AS non_null, COALESCE(SUM(octet_length(encode(extra_people))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'minimum_nights' AS "column", 24 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(minimum_nights) AS non_null, 8 * COUNT(minimum_nights) AS logical_bytes FROM listings
UNION ALL
SELECT 'maximum_nights' AS "column", 25 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(maximum_nights) AS non_null, 8 * COUNT(maximum_nights) AS logical_bytes FROM listings
UNION ALL
SELECT 'number_of_reviews' AS "column", 26 AS position, 'bigint' AS data_type, COUNT(*) AS "rows", COUNT(number_of_reviews) AS non_null, 8 * COUNT(number_of_reviews) AS logical_bytes FROM listings
UNION ALL
SELECT 'review_scores_rating' AS "column", 27 AS position, 'double' AS data_type, COUNT(*) AS "rows", COUNT(review_scores_rating) AS non_null, 8 * COUNT(review_scores_rating) AS logical_bytes FROM listings
UNION ALL
SELECT 'instant_bookable' AS "column", 28 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(instant_bookable) AS non_null, COALESCE(SUM(octet_length(encode(instant_bookable))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'is_business_travel_ready' AS "column", 29 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(is_business_travel_ready) AS non_null, COALESCE(SUM(octet_length(encode(is_business_travel_ready))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'cancellation_policy' AS "column", 30 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(cancellation_policy) AS non_null, COALESCE(SUM(octet_length(encode(cancellation_policy))), 0) AS logical_bytes FROM listings
UNION ALL
SELECT 'description' AS "column", 31 AS position, 'string' AS data_type, COUNT(*) AS "rows", COUNT(description) AS non_null, COALESCE(SUM(octet_length(encode(description))), 0) AS logical_bytes FROM listings
