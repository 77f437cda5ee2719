-- ROC curve of maximum heart rate as a score for the diagnosis.
WITH s AS (SELECT thalach AS t, (target = 1)::INTEGER AS pos, (target <> 1)::INTEGER AS neg FROM patients WHERE thalach IS NOT NULL),
d AS (SELECT t, SUM(pos) AS pos, SUM(neg) AS neg FROM s GROUP BY t),
c AS (SELECT t, pos, neg, ROW_NUMBER() OVER (ORDER BY t DESC)::INTEGER AS point,
             SUM(pos) OVER (ORDER BY t DESC) AS tp, SUM(neg) OVER (ORDER BY t DESC) AS fp FROM d),
tot AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM s)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0 AS fp, 0 AS tp,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot WHERE P IS NOT NULL
UNION ALL
SELECT point, t, fp, tp, CASE WHEN N > 0 THEN fp::DOUBLE / N END, CASE WHEN P > 0 THEN tp::DOUBLE / P END FROM c, tot
