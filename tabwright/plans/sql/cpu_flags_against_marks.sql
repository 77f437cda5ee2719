-- Robust z-score flags against written-down incidents, as a 2x2 matrix.
WITH first AS (
  SELECT host_id, ts, value FROM (
    SELECT host_id, ts, value,
           ROW_NUMBER() OVER (PARTITION BY host_id, ts ORDER BY ingested_at, value NULLS FIRST) AS rn
    FROM cpu_metrics) d
  WHERE rn = 1),
r AS (SELECT * FROM first WHERE value IS NOT NULL),
m AS (SELECT host_id, QUANTILE_CONT(value, 0.5) AS m FROM r GROUP BY host_id),
d AS (SELECT r.host_id, ABS(r.value - m.m) AS dev FROM r JOIN m USING (host_id)),
s AS (SELECT m.host_id, m.m, QUANTILE_CONT(dev, 0.5) AS mad FROM m JOIN d USING (host_id) GROUP BY m.host_id, m.m),
z AS (
  SELECT r.host_id, r.ts, r.value,
         CASE WHEN s.mad <> 0 THEN 0.6745 * (r.value - s.m) / s.mad END AS z,
         CASE WHEN s.mad = 0 THEN CASE WHEN r.value <> s.m THEN -1 ELSE 1 END
              WHEN 0.6745 * (r.value - s.m) / s.mad >= 3.5 OR 0.6745 * (r.value - s.m) / s.mad <= -3.5 THEN -1
              ELSE 1 END AS is_anomaly
  FROM r JOIN s USING (host_id)),
marks AS (SELECT DISTINCT host_id, ts FROM anomaly_marks),
lab AS (SELECT CASE WHEN marks.host_id IS NOT NULL THEN -1 ELSE 1 END AS actual, z.is_anomaly AS predicted
        FROM z LEFT JOIN marks USING (host_id, ts)),
cells AS (SELECT * FROM (VALUES (1, 1), (1, -1), (-1, 1), (-1, -1)) v(actual, predicted))
SELECT cells.actual, cells.predicted, COUNT(lab.actual) AS "rows"
FROM cells LEFT JOIN lab ON cells.actual = lab.actual AND cells.predicted = lab.predicted
GROUP BY cells.actual, cells.predicted
