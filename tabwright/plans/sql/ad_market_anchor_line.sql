-- Per market, sales estimated by the line through the first and fifth campaigns in time.
WITH p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY market ORDER BY week_start, campaign_id) - 1 AS position FROM ad_campaigns),
a AS (SELECT market, COUNT(*) AS n,
             MAX(tv) FILTER (WHERE position = 0) AS x0, MAX(vendas) FILTER (WHERE position = 0) AS y0,
             MAX(tv) FILTER (WHERE position = 4) AS x4, MAX(vendas) FILTER (WHERE position = 4) AS y4
      FROM p GROUP BY market)
SELECT campaign_id, market, week_start, tv, vendas,
       CASE WHEN n >= 5 AND x4 <> x0 THEN y0 + (y4 - y0) / (x4 - x0) * (tv - x0) END AS estimate
FROM p JOIN a USING (market)
