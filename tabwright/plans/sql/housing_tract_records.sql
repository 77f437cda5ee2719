-- Tract records rebuilt from two wrapped lines after each file's preamble.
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
SELECT * FROM recs
