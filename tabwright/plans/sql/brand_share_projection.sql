-- Brand shares per region projected 0, 1, 2, 3 and 10 months from the first month.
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
      FROM full_pairs),
m1 AS (SELECT region, src, dst, p FROM t WHERE region NOT IN (SELECT region FROM t WHERE p IS NULL)),
m2 AS (SELECT x.region, x.src, y.dst, SUM(x.p * y.p) AS p FROM m1 x JOIN m1 y ON x.region = y.region AND x.dst = y.src GROUP BY x.region, x.src, y.dst),
m3 AS (SELECT x.region, x.src, y.dst, SUM(x.p * y.p) AS p FROM m2 x JOIN m1 y ON x.region = y.region AND x.dst = y.src GROUP BY x.region, x.src, y.dst),
m4 AS (SELECT x.region, x.src, y.dst, SUM(x.p * y.p) AS p FROM m2 x JOIN m2 y ON x.region = y.region AND x.dst = y.src GROUP BY x.region, x.src, y.dst),
m8 AS (SELECT x.region, x.src, y.dst, SUM(x.p * y.p) AS p FROM m4 x JOIN m4 y ON x.region = y.region AND x.dst = y.src GROUP BY x.region, x.src, y.dst),
m10 AS (SELECT x.region, x.src, y.dst, SUM(x.p * y.p) AS p FROM m8 x JOIN m2 y ON x.region = y.region AND x.dst = y.src GROUP BY x.region, x.src, y.dst),
first AS (SELECT region, brand FROM c WHERE period = 1 AND brand IS NOT NULL),
start AS (
  SELECT r.region, b.state, COUNT(f.brand)::DOUBLE / (SELECT COUNT(*) FROM first f2 WHERE f2.region = r.region) AS mass
  FROM (SELECT DISTINCT region FROM first WHERE region IN (SELECT region FROM m1)) r
  CROSS JOIN (VALUES ('P'), ('C')) b(state)
  LEFT JOIN first f ON f.region = r.region AND f.brand = b.state
  GROUP BY r.region, b.state)
SELECT region, 0 AS n, state, mass FROM start
UNION ALL SELECT s.region, 1 AS n, y.dst AS state, SUM(s.mass * y.p) AS mass FROM start s JOIN m1 y ON s.region = y.region AND s.state = y.src GROUP BY s.region, y.dst
UNION ALL SELECT s.region, 2 AS n, y.dst AS state, SUM(s.mass * y.p) AS mass FROM start s JOIN m2 y ON s.region = y.region AND s.state = y.src GROUP BY s.region, y.dst
UNION ALL SELECT s.region, 3 AS n, y.dst AS state, SUM(s.mass * y.p) AS mass FROM start s JOIN m3 y ON s.region = y.region AND s.state = y.src GROUP BY s.region, y.dst
UNION ALL SELECT s.region, 10 AS n, y.dst AS state, SUM(s.mass * y.p) AS mass FROM start s JOIN m10 y ON s.region = y.region AND s.state = y.src GROUP BY s.region, y.dst
