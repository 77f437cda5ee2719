-- Pearson r for every ordered pair of spend and sales columns.
SELECT col_a, col_b, n, r, ABS(r) AS abs_r FROM (
SELECT 'tv' AS col_a, 'tv' AS col_b, COUNT(*) FILTER (WHERE tv IS NOT NULL AND tv IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE tv IS NOT NULL AND tv IS NOT NULL) >= 2
        AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0 AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0
       THEN COVAR_SAMP(tv::DOUBLE, tv::DOUBLE) / (STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE tv IS NOT NULL) * STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE tv IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'tv' AS col_a, 'radio' AS col_b, COUNT(*) FILTER (WHERE tv IS NOT NULL AND radio IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE tv IS NOT NULL AND radio IS NOT NULL) >= 2
        AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0 AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0
       THEN COVAR_SAMP(tv::DOUBLE, radio::DOUBLE) / (STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE radio IS NOT NULL) * STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE tv IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'tv' AS col_a, 'jornal' AS col_b, COUNT(*) FILTER (WHERE tv IS NOT NULL AND jornal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE tv IS NOT NULL AND jornal IS NOT NULL) >= 2
        AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0 AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0
       THEN COVAR_SAMP(tv::DOUBLE, jornal::DOUBLE) / (STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE jornal IS NOT NULL) * STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE tv IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'tv' AS col_a, 'vendas' AS col_b, COUNT(*) FILTER (WHERE tv IS NOT NULL AND vendas IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE tv IS NOT NULL AND vendas IS NOT NULL) >= 2
        AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0 AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0
       THEN COVAR_SAMP(tv::DOUBLE, vendas::DOUBLE) / (STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE vendas IS NOT NULL) * STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE tv IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'radio' AS col_a, 'tv' AS col_b, COUNT(*) FILTER (WHERE radio IS NOT NULL AND tv IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE radio IS NOT NULL AND tv IS NOT NULL) >= 2
        AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0 AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0
       THEN COVAR_SAMP(radio::DOUBLE, tv::DOUBLE) / (STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE tv IS NOT NULL) * STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE radio IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'radio' AS col_a, 'radio' AS col_b, COUNT(*) FILTER (WHERE radio IS NOT NULL AND radio IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE radio IS NOT NULL AND radio IS NOT NULL) >= 2
        AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0 AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0
       THEN COVAR_SAMP(radio::DOUBLE, radio::DOUBLE) / (STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE radio IS NOT NULL) * STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE radio IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'radio' AS col_a, 'jornal' AS col_b, COUNT(*) FILTER (WHERE radio IS NOT NULL AND jornal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE radio IS NOT NULL AND jornal IS NOT NULL) >= 2
        AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0 AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0
       THEN COVAR_SAMP(radio::DOUBLE, jornal::DOUBLE) / (STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE jornal IS NOT NULL) * STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE radio IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'radio' AS col_a, 'vendas' AS col_b, COUNT(*) FILTER (WHERE radio IS NOT NULL AND vendas IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE radio IS NOT NULL AND vendas IS NOT NULL) >= 2
        AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0 AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0
       THEN COVAR_SAMP(radio::DOUBLE, vendas::DOUBLE) / (STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE vendas IS NOT NULL) * STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE radio IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'jornal' AS col_a, 'tv' AS col_b, COUNT(*) FILTER (WHERE jornal IS NOT NULL AND tv IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE jornal IS NOT NULL AND tv IS NOT NULL) >= 2
        AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0 AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0
       THEN COVAR_SAMP(jornal::DOUBLE, tv::DOUBLE) / (STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE tv IS NOT NULL) * STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE jornal IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'jornal' AS col_a, 'radio' AS col_b, COUNT(*) FILTER (WHERE jornal IS NOT NULL AND radio IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE jornal IS NOT NULL AND radio IS NOT NULL) >= 2
        AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0 AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0
       THEN COVAR_SAMP(jornal::DOUBLE, radio::DOUBLE) / (STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE radio IS NOT NULL) * STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE jornal IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'jornal' AS col_a, 'jornal' AS col_b, COUNT(*) FILTER (WHERE jornal IS NOT NULL AND jornal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE jornal IS NOT NULL AND jornal IS NOT NULL) >= 2
        AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0 AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0
       THEN COVAR_SAMP(jornal::DOUBLE, jornal::DOUBLE) / (STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE jornal IS NOT NULL) * STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE jornal IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'jornal' AS col_a, 'vendas' AS col_b, COUNT(*) FILTER (WHERE jornal IS NOT NULL AND vendas IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE jornal IS NOT NULL AND vendas IS NOT NULL) >= 2
        AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0 AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0
       THEN COVAR_SAMP(jornal::DOUBLE, vendas::DOUBLE) / (STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE vendas IS NOT NULL) * STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE jornal IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'vendas' AS col_a, 'tv' AS col_b, COUNT(*) FILTER (WHERE vendas IS NOT NULL AND tv IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE vendas IS NOT NULL AND tv IS NOT NULL) >= 2
        AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE tv IS NOT NULL) > 0 AND STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0
       THEN COVAR_SAMP(vendas::DOUBLE, tv::DOUBLE) / (STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE tv IS NOT NULL) * STDDEV_SAMP(tv::DOUBLE) FILTER (WHERE vendas IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'vendas' AS col_a, 'radio' AS col_b, COUNT(*) FILTER (WHERE vendas IS NOT NULL AND radio IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE vendas IS NOT NULL AND radio IS NOT NULL) >= 2
        AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE radio IS NOT NULL) > 0 AND STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0
       THEN COVAR_SAMP(vendas::DOUBLE, radio::DOUBLE) / (STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE radio IS NOT NULL) * STDDEV_SAMP(radio::DOUBLE) FILTER (WHERE vendas IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'vendas' AS col_a, 'jornal' AS col_b, COUNT(*) FILTER (WHERE vendas IS NOT NULL AND jornal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE vendas IS NOT NULL AND jornal IS NOT NULL) >= 2
        AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE jornal IS NOT NULL) > 0 AND STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0
       THEN COVAR_SAMP(vendas::DOUBLE, jornal::DOUBLE) / (STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE jornal IS NOT NULL) * STDDEV_SAMP(jornal::DOUBLE) FILTER (WHERE vendas IS NOT NULL)) END AS r
FROM ad_campaigns
UNION ALL
SELECT 'vendas' AS col_a, 'vendas' AS col_b, COUNT(*) FILTER (WHERE vendas IS NOT NULL AND vendas IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE vendas IS NOT NULL AND vendas IS NOT NULL) >= 2
        AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0 AND STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE vendas IS NOT NULL) > 0
       THEN COVAR_SAMP(vendas::DOUBLE, vendas::DOUBLE) / (STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE vendas IS NOT NULL) * STDDEV_SAMP(vendas::DOUBLE) FILTER (WHERE vendas IS NOT NULL)) END AS r
FROM ad_campaigns
) t
