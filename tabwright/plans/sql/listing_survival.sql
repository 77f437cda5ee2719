-- Share of new listings still on the market after each number of months, per room type.
WITH periods AS (
  SELECT id, room_type,
         CASE lower(substr(source_file, 1, 3))
           WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
           WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
           WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END
         + 12 * CASE WHEN regexp_matches(source_file, '(\d{4})\.csv$') THEN regexp_extract(source_file, '(\d{4})\.csv$', 1)::INTEGER END AS m
  FROM listings
), stays AS (
  SELECT id, min(m) AS first, max(m) AS last, max(m) - min(m) + 1 AS months, arg_min(room_type, (m, room_type)) AS room_type
  FROM periods WHERE m IS NOT NULL GROUP BY id
), fresh AS (
  SELECT room_type, months, last < (SELECT max(last) FROM stays) AS gone
  FROM stays WHERE first > (SELECT min(first) FROM stays)
), steps AS (
  SELECT room_type, unnest(range(1, max(months) + 1))::INTEGER AS months FROM fresh GROUP BY room_type
), counts AS (
  SELECT s.room_type, s.months, count(*) AS at_risk, count(*) FILTER (f.gone AND f.months = s.months) AS gone
  FROM steps s JOIN fresh f ON f.room_type = s.room_type AND f.months >= s.months GROUP BY ALL
)
SELECT room_type, months, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY room_type ORDER BY months) AS survival
FROM counts
