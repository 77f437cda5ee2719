-- Per region, probability of each next-month brand given this month's brand.
WITH c AS (
  SELECT shopper_id, period, MIN(region) AS region,
         MIN(CASE WHEN upper(trim(brand)) IN ('P', 'C') THEN upper(trim(brand)) END) AS brand
  FROM brand_choices GROUP BY shopper_id, period),
pairs AS (
  SELECT a.region, a.brand AS src, b.brand AS dst, COUNT(*) AS pairs
  FROM c a JOIN c b ON a.shopper_id = b.shopper_id AND b.period = a.period + 1
  WHERE a.brand IS NOT NULL AND b.brand IS NOT NULL
  GROUP BY a.region, a.brand, b.brand),
grid AS (SELECT r.region, s.src, d.dst FROM (SELECT DISTINCT region FROM c) r,
         (VALUES ('P'), ('C')) s(src), (VALUES ('P'), ('C')) d(dst)),
full_pairs AS (SELECT g.region, g.src, g.dst, COALESCE(p.pairs, 0) AS pairs FROM grid g LEFT JOIN pairs p USING (region, src, dst)),
t AS (SELECT region, src, dst, pairs,
             CASE WHEN SUM(pairs) OVER (PARTITION BY region, src) > 0
                  THEN pairs::DOUBLE / SUM(pairs) OVER (PARTITION BY region, src) END AS p
      FROM full_pairs)
SELECT * FROM t
