-- Later CPU readings flagged against each server's median and MAD of its first 3,550 readings.
WITH first AS (
  SELECT host_id, ts, value FROM (
    SELECT host_id, ts, value,
           ROW_NUMBER() OVER (PARTITION BY host_id, ts ORDER BY ingested_at, value NULLS FIRST) AS rn
    FROM cpu_metrics) d
  WHERE rn = 1),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY host_id ORDER BY ts) - 1 AS position FROM first WHERE value IS NOT NULL),
tr AS (SELECT * FROM r WHERE position < 3550),
m AS (SELECT host_id, QUANTILE_CONT(value, 0.5) AS m FROM tr GROUP BY host_id),
s AS (SELECT m.host_id, m.m, QUANTILE_CONT(ABS(tr.value - m.m), 0.5) AS mad FROM m JOIN tr USING (host_id) GROUP BY m.host_id, m.m)
SELECT r.host_id, r.ts, r.value,
       CASE WHEN s.mad <> 0 THEN 0.6745 * (r.value - s.m) / s.mad END AS z,
       CASE WHEN s.mad = 0 THEN CASE WHEN r.value <> s.m THEN -1 ELSE 1 END
            WHEN 0.6745 * (r.value - s.m) / s.mad >= 3.5 OR 0.6745 * (r.value - s.m) / s.mad <= -3.5 THEN -1
            ELSE 1 END AS is_anomaly
FROM r JOIN s USING (host_id) WHERE r.position >= 3550
