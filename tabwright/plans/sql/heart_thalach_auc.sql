-- Area under the ROC curve of maximum heart rate.
WITH s AS (SELECT thalach AS t, (target = 1)::INTEGER AS pos, (target <> 1)::INTEGER AS neg FROM patients WHERE thalach IS NOT NULL),
d AS (SELECT t, SUM(pos) AS pos, SUM(neg) AS neg FROM s GROUP BY t),
c AS (SELECT t, pos, neg, ROW_NUMBER() OVER (ORDER BY t DESC)::INTEGER AS point,
             SUM(pos) OVER (ORDER BY t DESC) AS tp, SUM(neg) OVER (ORDER BY t DESC) AS fp FROM d),
tot AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM s)
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(neg * (tp - pos / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc,
       COALESCE(SUM(pos), 0) AS positives, COALESCE(SUM(neg), 0) AS negatives FROM c
