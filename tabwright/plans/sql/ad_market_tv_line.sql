-- Per market, least-squares line of sales on TV spend and its R^2.
SELECT market, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(tv) > 0 THEN REGR_SLOPE(vendas, tv) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(tv) > 0 THEN REGR_INTERCEPT(vendas, tv) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(tv) > 0 AND VAR_POP(vendas) > 0 THEN POW(CORR(tv, vendas), 2) END AS r2
FROM ad_campaigns WHERE tv IS NOT NULL AND vendas IS NOT NULL GROUP BY market
