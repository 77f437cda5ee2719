-- 100 equal-width bins of parsed nightly price with counts and densities.
WITH v AS (SELECT TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings),
x AS (SELECT x FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
s AS (SELECT MIN(x) AS mn, MAX(x) AS mx, COUNT(*) AS n FROM x),
b AS (SELECT LEAST(FLOOR((x - mn) / ((mx - mn) / 100)), 99)::INTEGER AS bin FROM x, s WHERE mx > mn),
c AS (SELECT bin, COUNT(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT range::INTEGER AS bin FROM range(100))
SELECT g.bin, mn + g.bin * ((mx - mn) / 100) AS lo,
       CASE WHEN g.bin = 99 THEN mx ELSE mn + (g.bin + 1) * ((mx - mn) / 100) END AS hi,
       COALESCE(cnt, 0) AS "rows", COALESCE(cnt, 0) / (n * ((mx - mn) / 100)) AS density
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin WHERE mx > mn
UNION ALL
SELECT 0, mn, mn, n, NULL FROM s WHERE mx = mn
