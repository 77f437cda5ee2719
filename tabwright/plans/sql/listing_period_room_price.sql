-- Price profile per file period and room type, with rows scraped before the file's month.
WITH v AS (
  SELECT CASE WHEN regexp_matches(source_file, '(\d{4})\.csv$') THEN regexp_extract(source_file, '(\d{4})\.csv$', 1)::INTEGER END AS ano,
         CASE lower(substr(source_file, 1, 3))
           WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
           WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
           WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END::INTEGER AS mes,
         room_type, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x,
         CASE WHEN regexp_matches(last_scraped, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(last_scraped, '%Y-%m-%d') END AS scraped
  FROM listings)
SELECT ano, mes, room_type, COUNT(*) AS "rows", COUNT(x) AS priced, AVG(x) AS mean_price,
       QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q75,
       COUNT(*) FILTER (WHERE year(scraped) * 12 + month(scraped) < ano * 12 + mes) AS late_rows
FROM v GROUP BY ano, mes, room_type
