-- Monthly brand counts and share of P per region.
WITH c AS (
  SELECT shopper_id, period, MIN(region) AS region,
         MIN(CASE WHEN upper(trim(brand)) IN ('P', 'C') THEN upper(trim(brand)) END) AS brand
  FROM brand_choices GROUP BY shopper_id, period)
SELECT period, region, COUNT(DISTINCT shopper_id) AS shoppers,
       COUNT(*) FILTER (WHERE brand = 'P') AS p_count, COUNT(*) FILTER (WHERE brand = 'C') AS c_count,
       COUNT(*) FILTER (WHERE brand IS NULL) AS unobserved,
       CASE WHEN COUNT(brand) > 0 THEN (COUNT(*) FILTER (WHERE brand = 'P'))::DOUBLE / COUNT(brand) END AS p_share
FROM c GROUP BY period, region
