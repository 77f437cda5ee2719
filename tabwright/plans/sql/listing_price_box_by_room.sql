-- Box-plot summary of parsed nightly price per room type.
WITH p AS (SELECT room_type, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings WHERE room_type IS NOT NULL),
v AS (SELECT * FROM p WHERE x IS NOT NULL),
q AS (SELECT room_type, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.75) AS q3 FROM v GROUP BY room_type),
f AS (SELECT room_type, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.room_type, COUNT(*) AS n, f.q1, f.q3, f.lo, f.hi,
       MIN(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS whisker_lo,
       MAX(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS whisker_hi,
       COUNT(*) FILTER (WHERE x < f.lo OR x > f.hi) AS n_outliers
FROM v JOIN f USING (room_type)
GROUP BY f.room_type, f.q1, f.q3, f.lo, f.hi
