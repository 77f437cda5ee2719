-- Every sixth reading per station in time order.
WITH r AS (SELECT DISTINCT ON (station_id, date_time) station_id, CASE WHEN regexp_matches(date_time, '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(date_time, '%d.%m.%Y %H:%M:%S') END AS ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM weather_readings),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos FROM r WHERE ts IS NOT NULL),
hourly AS (SELECT station_id, ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM p WHERE pos >= 5 AND (pos - 5) % 6 = 0)
SELECT * FROM hourly
