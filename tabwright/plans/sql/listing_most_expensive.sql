-- The ten most expensive listing rows by parsed nightly price.
WITH v AS (SELECT id, source_file, property_type, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_value FROM listings)
SELECT ROW_NUMBER() OVER (ORDER BY price_value DESC, id ASC, encode(source_file) ASC)::INTEGER AS rank,
       id, source_file, price_value, property_type
FROM v WHERE price_value IS NOT NULL AND NOT isnan(price_value)
ORDER BY rank LIMIT 10
