-- count, mean, sample std, min, interpolated quartiles and max of each numeric listing column.
SELECT 'latitude' AS "column", COUNT(latitude) AS count, AVG(latitude::DOUBLE) AS mean, CASE WHEN COUNT(latitude) >= 2 THEN STDDEV_SAMP(latitude::DOUBLE) END AS std, MIN(latitude::DOUBLE) AS min, QUANTILE_CONT(latitude::DOUBLE, 0.25) AS q25, QUANTILE_CONT(latitude::DOUBLE, 0.5) AS q50, QUANTILE_CONT(latitude::DOUBLE, 0.75) AS q75, MAX(latitude::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'longitude' AS "column", COUNT(longitude) AS count, AVG(longitude::DOUBLE) AS mean, CASE WHEN COUNT(longitude) >= 2 THEN STDDEV_SAMP(longitude::DOUBLE) END AS std, MIN(longitude::DOUBLE) AS min, QUANTILE_CONT(longitude::DOUBLE, 0.25) AS q25, QUANTILE_CONT(longitude::DOUBLE, 0.5) AS q50, QUANTILE_CONT(longitude::DOUBLE, 0.75) AS q75, MAX(longitude::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'accommodates' AS "column", COUNT(accommodates) AS count, AVG(accommodates::DOUBLE) AS mean, CASE WHEN COUNT(accommodates) >= 2 THEN STDDEV_SAMP(accommodates::DOUBLE) END AS std, MIN(accommodates::DOUBLE) AS min, QUANTILE_CONT(accommodates::DOUBLE, 0.25) AS q25, QUANTILE_CONT(accommodates::DOUBLE, 0.5) AS q50, QUANTILE_CONT(accommodates::DOUBLE, 0.75) AS q75, MAX(accommodates::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'bathrooms' AS "column", COUNT(bathrooms) AS count, AVG(bathrooms::DOUBLE) AS mean, CASE WHEN COUNT(bathrooms) >= 2 THEN STDDEV_SAMP(bathrooms::DOUBLE) END AS std, MIN(bathrooms::DOUBLE) AS min, QUANTILE_CONT(bathrooms::DOUBLE, 0.25) AS q25, QUANTILE_CONT(bathrooms::DOUBLE, 0.5) AS q50, QUANTILE_CONT(bathrooms::DOUBLE, 0.75) AS q75, MAX(bathrooms::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'bedrooms' AS "column", COUNT(bedrooms) AS count, AVG(bedrooms::DOUBLE) AS mean, CASE WHEN COUNT(bedrooms) >= 2 THEN STDDEV_SAMP(bedrooms::DOUBLE) END AS std, MIN(bedrooms::DOUBLE) AS min, QUANTILE_CONT(bedrooms::DOUBLE, 0.25) AS q25, QUANTILE_CONT(bedrooms::DOUBLE, 0.5) AS q50, QUANTILE_CONT(bedrooms::DOUBLE, 0.75) AS q75, MAX(bedrooms::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'beds' AS "column", COUNT(beds) AS count, AVG(beds::DOUBLE) AS mean, CASE WHEN COUNT(beds) >= 2 THEN STDDEV_SAMP(beds::DOUBLE) END AS std, MIN(beds::DOUBLE) AS min, QUANTILE_CONT(beds::DOUBLE, 0.25) AS q25, QUANTILE_CONT(beds::DOUBLE, 0.5) AS q50, QUANTILE_CONT(beds::DOUBLE, 0.75) AS q75, MAX(beds::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'square_feet' AS "column", COUNT(square_feet) AS count, AVG(square_feet::DOUBLE) AS mean, CASE WHEN COUNT(square_feet) >= 2 THEN STDDEV_SAMP(square_feet::DOUBLE) END AS std, MIN(square_feet::DOUBLE) AS min, QUANTILE_CONT(square_feet::DOUBLE, 0.25) AS q25, QUANTILE_CONT(square_feet::DOUBLE, 0.5) AS q50, QUANTILE_CONT(square_feet::DOUBLE, 0.75) AS q75, MAX(square_feet::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'guests_included' AS "column", COUNT(guests_included) AS count, AVG(guests_included::DOUBLE) AS mean, CASE WHEN COUNT(guests_included) >= 2 THEN STDDEV_SAMP(guests_included::DOUBLE) END AS std, MIN(guests_included::DOUBLE) AS min, QUANTILE_CONT(guests_included::DOUBLE, 0.25) AS q25, QUANTILE_CONT(guests_included::DOUBLE, 0.5) AS q50, QUANTILE_CONT(guests_included::DOUBLE, 0.75) AS q75, MAX(guests_included::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'minimum_nights' AS "column", COUNT(minimum_nights) AS count, AVG(minimum_nights::DOUBLE) AS mean, CASE WHEN COUNT(minimum_nights) >= 2 THEN STDDEV_SAMP(minimum_nights::DOUBLE) END AS std, MIN(minimum_nights::DOUBLE) AS min, QUANTILE_CONT(minimum_nights::DOUBLE, 0.25) AS q25, QUANTILE_CONT(minimum_nights::DOUBLE, 0.5) AS q50, QUANTILE_CONT(minimum_nights::DOUBLE, 0.75) AS q75, MAX(minimum_nights::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'maximum_nights' AS "column", COUNT(maximum_nights) AS count, AVG(maximum_nights::DOUBLE) AS mean, CASE WHEN COUNT(maximum_nights) >= 2 THEN STDDEV_SAMP(maximum_nights::DOUBLE) END AS std, MIN(maximum_nights::DOUBLE) AS min, QUANTILE_CONT(maximum_nights::DOUBLE, 0.25) AS q25, QUANTILE_CONT(maximum_nights::DOUBLE, 0.5) AS q50, QUANTILE_CONT(maximum_nights::DOUBLE, 0.75) AS q75, MAX(maximum_nights::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'number_of_reviews' AS "column", COUNT(number_of_reviews) AS count, AVG(number_of_reviews::DOUBLE) AS mean, CASE WHEN COUNT(number_of_reviews) >= 2 THEN STDDEV_SAMP(number_of_reviews::DOUBLE) END AS std, MIN(number_of_reviews::DOUBLE) AS min, QUANTILE_CONT(number_of_reviews::DOUBLE, 0.25) AS q25, QUANTILE_CONT(number_of_reviews::DOUBLE, 0.5) AS q50, QUANTILE_CONT(number_of_reviews::DOUBLE, 0.75) AS q75, MAX(number_of_reviews::DOUBLE) AS max FROM listings
UNION ALL
SELECT 'review_scores_rating' AS "column", COUNT(review_scores_rating) AS count, AVG(review_scores_rating::DOUBLE) AS mean, CASE WHEN COUNT(review_scores_rating) >= 2 THEN STDDEV_SAMP(review_scores_rating::DOUBLE) END AS std, MIN(review_scores_rating::DOUBLE) AS min, QUANTILE_CONT(review_scores_rating::DOUBLE, 0.25) AS q25, QUANTILE_CONT(review_scores_rating::DOUBLE, 0.5) AS q50, QUANTILE_CONT(review_scores_rating::DOUBLE, 0.75) AS q75, MAX(review_scores_rating::DOUBLE) AS max FROM listings
