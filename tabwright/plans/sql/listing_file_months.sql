-- Month (Portuguese prefix) and year of each monthly file name, with its rows.
SELECT source_file,
       CASE lower(substr(source_file, 1, 3))
         WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
         WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
         WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END::INTEGER AS mes,
       CASE WHEN regexp_matches(source_file, '(\d{4})\.csv$') THEN regexp_extract(source_file, '(\d{4})\.csv$', 1)::INTEGER END AS ano,
       COUNT(*) AS "rows"
FROM listings GROUP BY source_file
