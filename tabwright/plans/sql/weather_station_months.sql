-- Monthly readings, temperature mean and range, mean pressure and wind sentinels per station.
WITH r AS (SELECT DISTINCT ON (station_id, date_time) station_id, date_time, CASE WHEN regexp_matches(date_time, '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(date_time, '%d.%m.%Y %H:%M:%S') END AS ts, t_degc, p_mbar, wv_ms FROM weather_readings)
SELECT station_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, COUNT(*) AS readings,
       AVG(t_degc) AS t_mean, MIN(t_degc) AS t_min, MAX(t_degc) AS t_max, AVG(p_mbar) AS p_mean,
       COUNT(*) FILTER (WHERE wv_ms = -9999) AS wind_sentinel
FROM r WHERE ts IS NOT NULL GROUP BY ALL
