-- Listing rows at positions 30 to 39 ordered by id, then source file.
WITH v AS (SELECT (ROW_NUMBER() OVER (ORDER BY id, encode(source_file), price NULLS FIRST) - 1)::BIGINT AS position, id, source_file, price FROM listings)
SELECT * FROM v WHERE position >= 30 AND position < 40
