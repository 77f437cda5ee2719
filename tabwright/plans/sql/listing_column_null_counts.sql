-- Nulls per listing column and whether they pass the sparse-column limit.
SELECT 'id' AS "column", COUNT(*) - COUNT(id) AS nulls, (COUNT(*) - COUNT(id))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(id)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'source_file' AS "column", COUNT(*) - COUNT(source_file) AS nulls, (COUNT(*) - COUNT(source_file))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(source_file)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'last_scraped' AS "column", COUNT(*) - COUNT(last_scraped) AS nulls, (COUNT(*) - COUNT(last_scraped))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(last_scraped)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'host_id' AS "column", COUNT(*) - COUNT(host_id) AS nulls, (COUNT(*) - COUNT(host_id))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(host_id)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'host_is_superhost' AS "column", COUNT(*) - COUNT(host_is_superhost) AS nulls, (COUNT(*) - COUNT(host_is_superhost))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(host_is_superhost)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'host_listings_count' AS "column", COUNT(*) - COUNT(host_listings_count) AS nulls, (COUNT(*) - COUNT(host_listings_count))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(host_listings_count)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'host_total_listings_count' AS "column", COUNT(*) - COUNT(host_total_listings_count) AS nulls, (COUNT(*) - COUNT(host_total_listings_count))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(host_total_listings_count)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'latitude' AS "column", COUNT(*) - COUNT(latitude) AS nulls, (COUNT(*) - COUNT(latitude))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(latitude)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'longitude' AS "column", COUNT(*) - COUNT(longitude) AS nulls, (COUNT(*) - COUNT(longitude))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(longitude)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'property_type' AS "column", COUNT(*) - COUNT(property_type) AS nulls, (COUNT(*) - COUNT(property_type))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(property_type)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'room_type' AS "column", COUNT(*) - COUNT(room_type) AS nulls, (COUNT(*) - COUNT(room_type))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(room_type)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'accommodates' AS "column", COUNT(*) - COUNT(accommodates) AS nulls, (COUNT(*) - COUNT(accommodates))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(accommodates)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'bathrooms' AS "column", COUNT(*) - COUNT(bathrooms) AS nulls, (COUNT(*) - COUNT(bathrooms))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(bathrooms)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'bedrooms' AS "column", COUNT(*) - COUNT(bedrooms) AS nulls, (COUNT(*) - COUNT(bedrooms))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(bedrooms)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'beds' AS "column", COUNT(*) - COUNT(beds) AS nulls, (COUNT(*) - COUNT(beds))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(beds)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'bed_type' AS "column", COUNT(*) - COUNT(bed_type) AS nulls, (COUNT(*) - COUNT(bed_type))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(bed_type)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'amenities' AS "column", COUNT(*) - COUNT(amenities) AS nulls, (COUNT(*) - COUNT(amenities))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(amenities)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'square_feet' AS "column", COUNT(*) - COUNT(square_feet) AS nulls, (COUNT(*) - COUNT(square_feet))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(square_feet)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'price' AS "column", COUNT(*) - COUNT(price) AS nulls, (COUNT(*) - COUNT(price))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(price)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'weekly_price' AS "column", COUNT(*) - COUNT(weekly_price) AS nulls, (COUNT(*) - COUNT(weekly_price))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(weekly_price)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'security_deposit' AS "column", COUNT(*) - COUNT(security_deposit) AS nulls, (COUNT(*) - COUNT(security_deposit))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(security_deposit)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'cleaning_fee' AS "column", COUNT(*) - COUNT(cleaning_fee) AS nulls, (COUNT(*) - COUNT(cleaning_fee))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(cleaning_fee)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'guests_included' AS "column", COUNT(*) - COUNT(guests_included) AS nulls, (COUNT(*) - COUNT(guests_included))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(guests_included)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'extra_people' AS "column", COUNT(*) - COUNT(extra_people) AS nulls, (COUNT(*) - COUNT(extra_people))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(extra_people)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'minimum_nights' AS "column", COUNT(*) - COUNT(minimum_nights) AS nulls, (COUNT(*) - COUNT(minimum_nights))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(minimum_nights)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'maximum_nights' AS "column", COUNT(*) - COUNT(maximum_nights) AS nulls, (COUNT(*) - COUNT(maximum_nights))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(maximum_nights)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'number_of_reviews' AS "column", COUNT(*) - COUNT(number_of_reviews) AS nulls, (COUNT(*) - COUNT(number_of_reviews))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(number_of_reviews)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'review_scores_rating' AS "column", COUNT(*) - COUNT(review_scores_rating) AS nulls, (COUNT(*) - COUNT(review_scores_rating))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(review_scores_rating)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'instant_bookable' AS "column", COUNT(*) - COUNT(instant_bookable) AS nulls, (COUNT(*) - COUNT(instant_bookable))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(instant_bookable)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'is_business_travel_ready' AS "column", COUNT(*) - COUNT(is_business_travel_ready) AS nulls, (COUNT(*) - COUNT(is_business_travel_ready))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(is_business_travel_ready)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'cancellation_policy' AS "column", COUNT(*) - COUNT(cancellation_policy) AS nulls, (COUNT(*) - COUNT(cancellation_policy))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(cancellation_policy)) > 300000 AS over_limit FROM listings
UNION ALL
SELECT 'description' AS "column", COUNT(*) - COUNT(description) AS nulls, (COUNT(*) - COUNT(description))::DOUBLE / COUNT(*) AS null_share, (COUNT(*) - COUNT(description)) > 300000 AS over_limit FROM listings
