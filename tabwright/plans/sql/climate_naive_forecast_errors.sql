-- Persistence, same-hour-yesterday and training-mean temperature forecast errors per station and part.
WITH r AS (SELECT DISTINCT ON (station_id, date_time) station_id, CASE WHEN regexp_matches(date_time, '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(date_time, '%d.%m.%Y %H:%M:%S') END AS ts, t_degc FROM weather_readings),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos FROM r WHERE ts IS NOT NULL),
hourly AS (SELECT station_id, ts, t_degc FROM p WHERE pos >= 5 AND (pos - 5) % 6 = 0),
h AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS i FROM hourly),
l AS (SELECT a.station_id, a.i, a.t_degc, b.t_degc AS t_prev, c.t_degc AS t_day,
             CASE WHEN a.i - 7 < 60000 THEN 'train' WHEN a.i - 7 < 65000 THEN 'val' ELSE 'test' END AS split
      FROM h a JOIN h b ON b.station_id = a.station_id AND b.i = a.i - 1
               JOIN h c ON c.station_id = a.station_id AND c.i = a.i - 24
      WHERE a.i >= 24),
m AS (SELECT station_id, AVG(t_degc) AS t_mean FROM l WHERE split = 'train' GROUP BY station_id)
SELECT l.station_id, l.split, COUNT(*) AS n,
       AVG(POW(l.t_degc - l.t_prev, 2)) AS persistence_mse,
       AVG(POW(l.t_degc - l.t_day, 2)) AS seasonal_mse,
       AVG(POW(l.t_degc - m.t_mean, 2)) AS mean_mse
FROM l LEFT JOIN m USING (station_id)
WHERE l.t_degc IS NOT NULL AND l.t_prev IS NOT NULL AND l.t_day IS NOT NULL
GROUP BY l.station_id, l.split
