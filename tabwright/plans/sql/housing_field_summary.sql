-- count, mean, sample std, min, quartiles and max of the 14 tract fields.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t,
            ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS k
     FROM housing_lines WHERE line_no >= 21),
f AS (SELECT file_name, k // 2 AS record_no, k % 2 AS half,
             CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '\s+') END AS fields FROM l),
p AS (SELECT a.file_name, a.record_no, a.fields AS f1, b.fields AS f2
      FROM f a JOIN f b ON a.file_name = b.file_name AND a.record_no = b.record_no AND a.half = 0 AND b.half = 1),
c AS (SELECT file_name, record_no::BIGINT AS record_no,
  TRY_CAST(f1[1] AS DOUBLE) AS CRIM,
  TRY_CAST(f1[2] AS DOUBLE) AS ZN,
  TRY_CAST(f1[3] AS DOUBLE) AS INDUS,
  TRY_CAST(f1[4] AS DOUBLE) AS CHAS,
  TRY_CAST(f1[5] AS DOUBLE) AS NOX,
  TRY_CAST(f1[6] AS DOUBLE) AS RM,
  TRY_CAST(f1[7] AS DOUBLE) AS AGE,
  TRY_CAST(f1[8] AS DOUBLE) AS DIS,
  TRY_CAST(f1[9] AS DOUBLE) AS RAD,
  TRY_CAST(f1[10] AS DOUBLE) AS TAX,
  TRY_CAST(f1[11] AS DOUBLE) AS PTRATIO,
  TRY_CAST(f2[1] AS DOUBLE) AS B,
  TRY_CAST(f2[2] AS DOUBLE) AS LSTAT,
  TRY_CAST(f2[3] AS DOUBLE) AS PRICE,
  len(f1) AS n1, len(f2) AS n2 FROM p),
recs AS (SELECT * EXCLUDE (n1, n2) FROM c WHERE n1 = 11 AND n2 = 3 AND CRIM IS NOT NULL AND ZN IS NOT NULL AND INDUS IS NOT NULL AND CHAS IS NOT NULL AND NOX IS NOT NULL AND RM IS NOT NULL AND AGE IS NOT NULL AND DIS IS NOT NULL AND RAD IS NOT NULL AND TAX IS NOT NULL AND PTRATIO IS NOT NULL AND B IS NOT NULL AND LSTAT IS NOT NULL AND PRICE IS NOT NULL)
SELECT 'CRIM' AS "column", COUNT(CRIM) AS count, AVG(CRIM) AS mean, STDDEV_SAMP(CRIM) AS std, MIN(CRIM) AS min, QUANTILE_CONT(CRIM, 0.25) AS q25, QUANTILE_CONT(CRIM, 0.5) AS q50, QUANTILE_CONT(CRIM, 0.75) AS q75, MAX(CRIM) AS max FROM recs
UNION ALL
SELECT 'ZN' AS "column", COUNT(ZN) AS count, AVG(ZN) AS mean, STDDEV_SAMP(ZN) AS std, MIN(ZN) AS min, QUANTILE_CONT(ZN, 0.25) AS q25, QUANTILE_CONT(ZN, 0.5) AS q50, QUANTILE_CONT(ZN, 0.75) AS q75, MAX(ZN) AS max FROM recs
UNION ALL
SELECT 'INDUS' AS "column", COUNT(INDUS) AS count, AVG(INDUS) AS mean, STDDEV_SAMP(INDUS) AS std, MIN(INDUS) AS min, QUANTILE_CONT(INDUS, 0.25) AS q25, QUANTILE_CONT(INDUS, 0.5) AS q50, QUANTILE_CONT(INDUS, 0.75) AS q75, MAX(INDUS) AS max FROM recs
UNION ALL
SELECT 'CHAS' AS "column", COUNT(CHAS) AS count, AVG(CHAS) AS mean, STDDEV_SAMP(CHAS) AS std, MIN(CHAS) AS min, QUANTILE_CONT(CHAS, 0.25) AS q25, QUANTILE_CONT(CHAS, 0.5) AS q50, QUANTILE_CONT(CHAS, 0.75) AS q75, MAX(CHAS) AS max FROM recs
UNION ALL
SELECT 'NOX' AS "column", COUNT(NOX) AS count, AVG(NOX) AS mean, STDDEV_SAMP(NOX) AS std, MIN(NOX) AS min, QUANTILE_CONT(NOX, 0.25) AS q25, QUANTILE_CONT(NOX, 0.5) AS q50, QUANTILE_CONT(NOX, 0.75) AS q75, MAX(NOX) AS max FROM recs
UNION ALL
SELECT 'RM' AS "column", COUNT(RM) AS count, AVG(RM) AS mean, STDDEV_SAMP(RM) AS std, MIN(RM) AS min, QUANTILE_CONT(RM, 0.25) AS q25, QUANTILE_CONT(RM, 0.5) AS q50, QUANTILE_CONT(RM, 0.75) AS q75, MAX(RM) AS max FROM recs
UNION ALL
SELECT 'AGE' AS "column", COUNT(AGE) AS count, AVG(AGE) AS mean, STDDEV_SAMP(AGE) AS std, MIN(AGE) AS min, QUANTILE_CONT(AGE, 0.25) AS q25, QUANTILE_CONT(AGE, 0.5) AS q50, QUANTILE_CONT(AGE, 0.75) AS q75, MAX(AGE) AS max FROM recs
UNION ALL
SELECT 'DIS' AS "column", COUNT(DIS) AS count, AVG(DIS) AS mean, STDDEV_SAMP(DIS) AS std, MIN(DIS) AS min, QUANTILE_CONT(DIS, 0.25) AS q25, QUANTILE_CONT(DIS, 0.5) AS q50, QUANTILE_CONT(DIS, 0.75) AS q75, MAX(DIS) AS max FROM recs
UNION ALL
SELECT 'RAD' AS "column", COUNT(RAD) AS count, AVG(RAD) AS mean, STDDEV_SAMP(RAD) AS std, MIN(RAD) AS min, QUANTILE_CONT(RAD, 0.25) AS q25, QUANTILE_CONT(RAD, 0.5) AS q50, QUANTILE_CONT(RAD, 0.75) AS q75, MAX(RAD) AS max FROM recs
UNION ALL
SELECT 'TAX' AS "column", COUNT(TAX) AS count, AVG(TAX) AS mean, STDDEV_SAMP(TAX) AS std, MIN(TAX) AS min, QUANTILE_CONT(TAX, 0.25) AS q25, QUANTILE_CONT(TAX, 0.5) AS q50, QUANTILE_CONT(TAX, 0.75) AS q75, MAX(TAX) AS max FROM recs
UNION ALL
SELECT 'PTRATIO' AS "column", COUNT(PTRATIO) AS count, AVG(PTRATIO) AS mean, STDDEV_SAMP(PTRATIO) AS std, MIN(PTRATIO) AS min, QUANTILE_CONT(PTRATIO, 0.25) AS q25, QUANTILE_CONT(PTRATIO, 0.5) AS q50, QUANTILE_CONT(PTRATIO, 0.75) AS q75, MAX(PTRATIO) AS max FROM recs
UNION ALL
SELECT 'B' AS "column", COUNT(B) AS count, AVG(B) AS mean, STDDEV_SAMP(B) AS std, MIN(B) AS min, QUANTILE_CONT(B, 0.25) AS q25, QUANTILE_CONT(B, 0.5) AS q50, QUANTILE_CONT(B, 0.75) AS q75, MAX(B) AS max FROM recs
UNION ALL
SELECT 'LSTAT' AS "column", COUNT(LSTAT) AS count, AVG(LSTAT) AS mean, STDDEV_SAMP(LSTAT) AS std, MIN(LSTAT) AS min, QUANTILE_CONT(LSTAT, 0.25) AS q25, QUANTILE_CONT(LSTAT, 0.5) AS q50, QUANTILE_CONT(LSTAT, 0.75) AS q75, MAX(LSTAT) AS max FROM recs
UNION ALL
SELECT 'PRICE' AS "column", COUNT(PRICE) AS count, AVG(PRICE) AS mean, STDDEV_SAMP(PRICE) AS std, MIN(PRICE) AS min, QUANTILE_CONT(PRICE, 0.25) AS q25, QUANTILE_CONT(PRICE, 0.5) AS q50, QUANTILE_CONT(PRICE, 0.75) AS q75, MAX(PRICE) AS max FROM recs
