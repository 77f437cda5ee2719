-- Every non-null text cell of the listing table as (id, source_file, column, value).
SELECT id, source_file, 'last_scraped' AS "column", last_scraped AS value FROM listings WHERE last_scraped IS NOT NULL
UNION ALL
SELECT id, source_file, 'host_is_superhost' AS "column", host_is_superhost AS value FROM listings WHERE host_is_superhost IS NOT NULL
UNION ALL
SELECT id, source_file, 'host_listings_count' AS "column", host_listings_count AS value FROM listings WHERE host_listings_count IS NOT NULL
UNION ALL
SELECT id, source_file, 'host_total_listings_count' AS "column", host_total_listings_count AS value FROM listings WHERE host_total_listings_count IS NOT NULL
UNION ALL
SELECT id, source_file, 'property_type' AS "column", property_type AS value FROM listings WHERE property_type IS NOT NULL
UNION ALL
SELECT id, source_file, 'room_type' AS "column", room_type AS value FROM listings WHERE room_type IS NOT NULL
UNION ALL
SELECT id, source_file, 'bed_type' AS "column", bed_type AS value FROM listings WHERE bed_type IS NOT NULL
UNION ALL
SELECT id, source_file, 'amenities' AS "column", amenities AS value FROM listings WHERE amenities IS NOT NULL
UNION ALL
SELECT id, source_file, 'price' AS "column", price AS value FROM listings WHERE price IS NOT NULL
UNION ALL
SELECT id, source_file, 'weekly_price' AS "column", weekly_price AS value FROM listings WHERE weekly_price IS NOT NULL
UNION ALL
SELECT id, source_file, 'security_deposit' AS "column", security_deposit AS value FROM listings WHERE security_deposit IS NOT NULL
UNION ALL
SELECT id, source_file, 'cleaning_fee' AS "column", cleaning_fee AS value FROM listings WHERE cleaning_fee IS NOT NULL
UNION ALL
SELECT id, source_file, 'extra_people' AS "column", extra_people AS value FROM listings WHERE extra_people IS NOT NULL
UNION ALL
SELECT id, source_file, 'instant_bookable' AS "column", instant_bookable AS value FROM listings WHERE instant_bookable IS NOT NULL
UNION ALL
SELECT id, source_file, 'is_business_travel_ready' AS "column", is_business_travel_ready AS value FROM listings WHERE is_business_travel_ready IS NOT NULL
UNION ALL
SELECT id, source_file, 'cancellation_policy' AS "column", cancellation_policy AS value FROM listings WHERE cancellation_policy IS NOT NULL
UNION ALL
SELECT id, source_file, 'description' AS "column", description AS value FROM listings WHERE description IS NOT NULL
