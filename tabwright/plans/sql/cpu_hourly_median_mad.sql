-- Per server and hour of day: readings, median and unscaled MAD of first-delivered values.
WITH first AS (
  SELECT host_id, ts, value FROM (
    SELECT host_id, ts, value,
           ROW_NUMBER() OVER (PARTITION BY host_id, ts ORDER BY ingested_at, value NULLS FIRST) AS rn
    FROM cpu_metrics) d
  WHERE rn = 1),
r AS (SELECT host_id, hour(ts)::INTEGER AS hour, value FROM first WHERE value IS NOT NULL),
m AS (SELECT host_id, hour, COUNT(*) AS readings, QUANTILE_CONT(value, 0.5) AS median FROM r GROUP BY host_id, hour)
SELECT m.host_id, m.hour, m.readings, m.median, QUANTILE_CONT(ABS(r.value - m.median), 0.5) AS mad
FROM m JOIN r USING (host_id, hour)
GROUP BY m.host_id, m.hour, m.readings, m.median
