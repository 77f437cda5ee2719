-- Per-server count, nulls, sum, mean, median, sample std, min and max of readings.
WITH first AS (
  SELECT host_id, ts, value FROM (
    SELECT host_id, ts, value,
           ROW_NUMBER() OVER (PARTITION BY host_id, ts ORDER BY ingested_at, value NULLS FIRST) AS rn
    FROM cpu_metrics) d
  WHERE rn = 1)
SELECT host_id, COUNT(value) AS readings, COUNT(*) - COUNT(value) AS null_readings, SUM(value) AS sum,
       AVG(value) AS mean, QUANTILE_CONT(value, 0.5) AS median,
       CASE WHEN COUNT(value) >= 2 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min, MAX(value) AS max
FROM first GROUP BY host_id
