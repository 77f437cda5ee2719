-- Mean and population std of pressure and temperature over training windows and targets.
WITH r AS (SELECT DISTINCT ON (station_id, date_time) station_id, CASE WHEN regexp_matches(date_time, '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(date_time, '%d.%m.%Y %H:%M:%S') END AS ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM weather_readings),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos FROM r WHERE ts IS NOT NULL),
hourly AS (SELECT station_id, ts, p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, wv_ms, max_wv_ms, wd_deg FROM p WHERE pos >= 5 AND (pos - 5) % 6 = 0),
feat AS (
  SELECT h.station_id, h.ts, pr.p_mbar, h.t_degc,
         SIN(2 * PI() * epoch(h.ts) / 86400) AS day_sin, COS(2 * PI() * epoch(h.ts) / 86400) AS day_cos,
         SIN(2 * PI() * epoch(h.ts) / 31556952) AS year_sin, COS(2 * PI() * epoch(h.ts) / 31556952) AS year_cos
  FROM hourly h LEFT JOIN (SELECT station_id, ts, p_mbar FROM hourly) pr USING (station_id, ts)),
fpos AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS i FROM feat),
smp AS (SELECT station_id, ts, i - 7 AS position,
               LIST([p_mbar, t_degc]) OVER (PARTITION BY station_id ORDER BY i ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS x,
               [p_mbar, t_degc] AS y FROM fpos),
parts AS (SELECT *, CASE WHEN position < 60000 THEN 'train' WHEN position < 65000 THEN 'val' ELSE 'test' END AS split FROM smp WHERE position >= 0),
xv AS (SELECT station_id, UNNEST(x) AS row FROM parts WHERE split = 'train'),
vals AS (
  SELECT station_id, 'p_mbar' AS channel, 'x' AS part, row[1] AS v FROM xv
  UNION ALL SELECT station_id, 't_degc', 'x', row[2] FROM xv
  UNION ALL SELECT station_id, 'p_mbar', 'y', y[1] FROM parts WHERE split = 'train'
  UNION ALL SELECT station_id, 't_degc', 'y', y[2] FROM parts WHERE split = 'train')
SELECT station_id, channel, part, COUNT(v) AS n, AVG(v) AS mean, COALESCE(STDDEV_POP(v), 0) AS std
FROM vals WHERE v IS NOT NULL GROUP BY ALL
