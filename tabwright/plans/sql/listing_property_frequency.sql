-- Rows per non-null property type, share and rank (ties by byte order).
SELECT property_type, COUNT(*) AS "rows",
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, encode(property_type) ASC)::INTEGER AS rank
FROM listings WHERE property_type IS NOT NULL GROUP BY property_type
