-- Per host and file period: median parsed price and its change from the host's previous period.
WITH v AS (
  SELECT host_id,
         CASE WHEN regexp_matches(source_file, '(\d{4})\.csv$') THEN regexp_extract(source_file, '(\d{4})\.csv$', 1)::INTEGER END AS ano,
         CASE lower(substr(source_file, 1, 3))
           WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
           WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
           WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END::INTEGER AS mes,
         TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x
  FROM listings),
p AS (SELECT host_id, ano, mes, COUNT(*) AS priced, QUANTILE_CONT(x, 0.5) AS median_price
      FROM v WHERE ano IS NOT NULL AND mes IS NOT NULL AND x IS NOT NULL AND NOT isnan(x)
      GROUP BY host_id, ano, mes),
l AS (SELECT *, LAG(median_price) OVER (PARTITION BY host_id ORDER BY ano, mes) AS previous_median FROM p)
SELECT host_id, ano, mes, priced, median_price, previous_median,
       median_price - previous_median AS change,
       CASE WHEN previous_median <> 0 THEN (median_price - previous_median) / previous_median END AS relative_change
FROM l
