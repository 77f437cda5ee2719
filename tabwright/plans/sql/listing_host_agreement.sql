-- Rows where host_listings_count equals host_total_listings_count as exact text.
WITH t AS (SELECT COALESCE(host_listings_count = host_total_listings_count, FALSE) AS agree FROM listings),
flags AS (SELECT * FROM (VALUES (TRUE), (FALSE)) v(agree))
SELECT f.agree, COUNT(t.agree) AS "rows", COUNT(t.agree)::DOUBLE / (SELECT COUNT(*) FROM t) AS share
FROM flags f LEFT JOIN t ON f.agree = t.agree
GROUP BY f.agree
