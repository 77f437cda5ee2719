-- Exact distinct non-null values per listing column.
SELECT 'id' AS "column", COUNT(DISTINCT id) AS "distinct", COUNT(*) > COUNT(id) AS has_null FROM listings
UNION ALL
SELECT 'source_file' AS "column", COUNT(DISTINCT source_file) AS "distinct", COUNT(*) > COUNT(source_file) AS has_null FROM listings
UNION ALL
SELECT 'last_scraped' AS "column", COUNT(DISTINCT last_scraped) AS "distinct", COUNT(*) > COUNT(last_scraped) AS has_null FROM listings
UNION ALL
SELECT 'host_id' AS "column", COUNT(DISTINCT host_id) AS "distinct", COUNT(*) > COUNT(host_id) AS has_null FROM listings
UNION ALL
SELECT 'host_is_superhost' AS "column", COUNT(DISTINCT host_is_superhost) AS "distinct", COUNT(*) > COUNT(host_is_superhost) AS has_null FROM listings
UNION ALL
SELECT 'host_listings_count' AS "column", COUNT(DISTINCT host_listings_count) AS "distinct", COUNT(*) > COUNT(host_listings_count) AS has_null FROM listings
UNION ALL
SELECT 'host_total_listings_count' AS "column", COUNT(DISTINCT host_total_listings_count) AS "distinct", COUNT(*) > COUNT(host_total_listings_count) AS has_null FROM listings
UNION ALL
SELECT 'latitude' AS "column", COUNT(DISTINCT latitude) AS "distinct", COUNT(*) > COUNT(latitude) AS has_null FROM listings
UNION ALL
SELECT 'longitude' AS "column", COUNT(DISTINCT longitude) AS "distinct", COUNT(*) > COUNT(longitude) AS has_null FROM listings
UNION ALL
SELECT 'property_type' AS "column", COUNT(DISTINCT property_type) AS "distinct", COUNT(*) > COUNT(property_type) AS has_null FROM listings
UNION ALL
SELECT 'room_type' AS "column", COUNT(DISTINCT room_type) AS "distinct", COUNT(*) > COUNT(room_type) AS has_null FROM listings
UNION ALL
SELECT 'accommodates' AS "column", COUNT(DISTINCT accommodates) AS "distinct", COUNT(*) > COUNT(accommodates) AS has_null FROM listings
UNION ALL
SELECT 'bathrooms' AS "column", COUNT(DISTINCT bathrooms) AS "distinct", COUNT(*) > COUNT(bathrooms) AS has_null FROM listings
UNION ALL
SELECT 'bedrooms' AS "column", COUNT(DISTINCT bedrooms) AS "distinct", COUNT(*) > COUNT(bedrooms) AS has_null FROM listings
UNION ALL
SELECT 'beds' AS "column", COUNT(DISTINCT beds) AS "distinct", COUNT(*) > COUNT(beds) AS has_null FROM listings
UNION ALL
SELECT 'bed_type' AS "column", COUNT(DISTINCT bed_type) AS "distinct", COUNT(*) > COUNT(bed_type) AS has_null FROM listings
UNION ALL
SELECT 'amenities' AS "column", COUNT(DISTINCT amenities) AS "distinct", COUNT(*) > COUNT(amenities) AS has_null FROM listings
UNION ALL
SELECT 'square_feet' AS "column", COUNT(DISTINCT square_feet) AS "distinct", COUNT(*) > COUNT(square_feet) AS has_null FROM listings
UNION ALL
SELECT 'price' AS "column", COUNT(DISTINCT price) AS "distinct", COUNT(*) > COUNT(price) AS has_null FROM listings
UNION ALL
SELECT 'weekly_price' AS "column", COUNT(DISTINCT weekly_price) AS "distinct", COUNT(*) > COUNT(weekly_price) AS has_null FROM listings
UNION ALL
SELECT 'security_deposit' AS "column", COUNT(DISTINCT security_deposit) AS "distinct", COUNT(*) > COUNT(security_deposit) AS has_null FROM listings
UNION ALL
SELECT 'cleaning_fee' AS "column", COUNT(DISTINCT cleaning_fee) AS "distinct", COUNT(*) > COUNT(cleaning_fee) AS has_null FROM listings
UNION ALL
SELECT 'guests_included' AS "column", COUNT(DISTINCT guests_included) AS "distinct", COUNT(*) > COUNT(guests_included) AS has_null FROM listings
UNION ALL
SELECT 'extra_people' AS "column", COUNT(DISTINCT extra_people) AS "distinct", COUNT(*) > COUNT(extra_people) AS has_null FROM listings
UNION ALL
SELECT 'minimum_nights' AS "column", COUNT(DISTINCT minimum_nights) AS "distinct", COUNT(*) > COUNT(minimum_nights) AS has_null FROM listings
UNION ALL
SELECT 'maximum_nights' AS "column", COUNT(DISTINCT maximum_nights) AS "distinct", COUNT(*) > COUNT(maximum_nights) AS has_null FROM listings
UNION ALL
SELECT 'number_of_reviews' AS "column", COUNT(DISTINCT number_of_reviews) AS "distinct", COUNT(*) > COUNT(number_of_reviews) AS has_null FROM listings
UNION ALL
SELECT 'review_scores_rating' AS "column", COUNT(DISTINCT review_scores_rating) AS "distinct", COUNT(*) > COUNT(review_scores_rating) AS has_null FROM listings
UNION ALL
SELECT 'instant_bookable' AS "column", COUNT(DISTINCT instant_bookable) AS "distinct", COUNT(*) > COUNT(instant_bookable) AS has_null FROM listings
UNION ALL
SELECT 'is_business_travel_ready' AS "column", COUNT(DISTINCT is_business_travel_ready) AS "distinct", COUNT(*) > COUNT(is_business_travel_ready) AS has_null FROM listings
UNION ALL
SELECT 'cancellation_policy' AS "column", COUNT(DISTINCT cancellation_policy) AS "distinct", COUNT(*) > COUNT(cancellation_policy) AS has_null FROM listings
UNION ALL
SELECT 'description' AS "column", COUNT(DISTINCT description) AS "distinct", COUNT(*) > COUNT(description) AS has_null FROM listings
