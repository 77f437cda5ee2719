-- Gaussian kernel density of parsed nightly price on 200 even grid points.
WITH v AS (SELECT TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings),
x AS (SELECT x FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
s AS (SELECT MIN(x) AS mn, MAX(x) AS mx, COUNT(*) AS n, STDDEV_SAMP(x) * POW(COUNT(*), -0.2) AS h FROM x),
g AS (SELECT range::INTEGER AS grid_index, mn + range * (mx - mn) / 199 AS gx, n, h FROM range(200), s WHERE n >= 2 AND h > 0)
SELECT grid_index, gx AS x, SUM(EXP(-0.5 * POW((gx - x.x) / h, 2))) / (n * h * SQRT(2 * PI())) AS density
FROM g, x GROUP BY grid_index, gx, n, h
