-- 10x10 bin counts for every ordered pair of distinct spend and sales columns.
WITH l AS (
SELECT 'tv' AS col_x, 'radio' AS col_y, tv::DOUBLE AS x, radio::DOUBLE AS y FROM ad_campaigns WHERE tv IS NOT NULL AND radio IS NOT NULL
UNION ALL
SELECT 'tv' AS col_x, 'jornal' AS col_y, tv::DOUBLE AS x, jornal::DOUBLE AS y FROM ad_campaigns WHERE tv IS NOT NULL AND jornal IS NOT NULL
UNION ALL
SELECT 'tv' AS col_x, 'vendas' AS col_y, tv::DOUBLE AS x, vendas::DOUBLE AS y FROM ad_campaigns WHERE tv IS NOT NULL AND vendas IS NOT NULL
UNION ALL
SELECT 'radio' AS col_x, 'tv' AS col_y, radio::DOUBLE AS x, tv::DOUBLE AS y FROM ad_campaigns WHERE radio IS NOT NULL AND tv IS NOT NULL
UNION ALL
SELECT 'radio' AS col_x, 'jornal' AS col_y, radio::DOUBLE AS x, jornal::DOUBLE AS y FROM ad_campaigns WHERE radio IS NOT NULL AND jornal IS NOT NULL
UNION ALL
SELECT 'radio' AS col_x, 'vendas' AS col_y, radio::DOUBLE AS x, vendas::DOUBLE AS y FROM ad_campaigns WHERE radio IS NOT NULL AND vendas IS NOT NULL
UNION ALL
SELECT 'jornal' AS col_x, 'tv' AS col_y, jornal::DOUBLE AS x, tv::DOUBLE AS y FROM ad_campaigns WHERE jornal IS NOT NULL AND tv IS NOT NULL
UNION ALL
SELECT 'jornal' AS col_x, 'radio' AS col_y, jornal::DOUBLE AS x, radio::DOUBLE AS y FROM ad_campaigns WHERE jornal IS NOT NULL AND radio IS NOT NULL
UNION ALL
SELECT 'jornal' AS col_x, 'vendas' AS col_y, jornal::DOUBLE AS x, vendas::DOUBLE AS y FROM ad_campaigns WHERE jornal IS NOT NULL AND vendas IS NOT NULL
UNION ALL
SELECT 'vendas' AS col_x, 'tv' AS col_y, vendas::DOUBLE AS x, tv::DOUBLE AS y FROM ad_campaigns WHERE vendas IS NOT NULL AND tv IS NOT NULL
UNION ALL
SELECT 'vendas' AS col_x, 'radio' AS col_y, vendas::DOUBLE AS x, radio::DOUBLE AS y FROM ad_campaigns WHERE vendas IS NOT NULL AND radio IS NOT NULL
UNION ALL
SELECT 'vendas' AS col_x, 'jornal' AS col_y, vendas::DOUBLE AS x, jornal::DOUBLE AS y FROM ad_campaigns WHERE vendas IS NOT NULL AND jornal IS NOT NULL),
r AS (SELECT col_x, col_y, MIN(x) AS x0, MAX(x) AS x1, MIN(y) AS y0, MAX(y) AS y1 FROM l GROUP BY col_x, col_y),
b AS (SELECT l.col_x, l.col_y,
        CASE WHEN x1 = x0 THEN 0 ELSE LEAST(FLOOR((x - x0) / ((x1 - x0) / 10)), 9) END::INTEGER AS bin_x,
        CASE WHEN y1 = y0 THEN 0 ELSE LEAST(FLOOR((y - y0) / ((y1 - y0) / 10)), 9) END::INTEGER AS bin_y
      FROM l JOIN r USING (col_x, col_y))
SELECT col_x, col_y, bin_x, bin_y, COUNT(*) AS "rows" FROM b GROUP BY ALL
