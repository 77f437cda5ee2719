-- Five previous hourly temperatures and the next one.
WITH r AS (SELECT DISTINCT ON (station_id, date_time) station_id, CASE WHEN regexp_matches(date_time, '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(date_time, '%d.%m.%Y %H:%M:%S') END AS ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM weather_readings),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos FROM r WHERE ts IS NOT NULL),
hourly AS (SELECT station_id, ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM p WHERE pos >= 5 AND (pos - 5) % 6 = 0),
feat AS (
  SELECT h.station_id, h.ts, pr.p_mbar, h.t_degc,
         SIN(2 * PI() * epoch(h.ts) / 86400) AS day_sin, COS(2 * PI() * epoch(h.ts) / 86400) AS day_cos,
         SIN(2 * PI() * epoch(h.ts) / 31556952) AS year_sin, COS(2 * PI() * epoch(h.ts) / 31556952) AS year_cos
  FROM hourly h LEFT JOIN (SELECT station_id, ts, p_mbar FROM hourly) pr USING (station_id, ts)),
fpos AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS i FROM feat),
s AS (SELECT station_id, ts, i, LIST(t_degc) OVER (PARTITION BY station_id ORDER BY i ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS x, t_degc AS y FROM fpos)
SELECT station_id, ts, x, y FROM s WHERE i >= 5
