-- Pearson r for every ordered pair of heart columns.
SELECT col_a, col_b, n, r, ABS(r) AS abs_r FROM (
SELECT 'age' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'age' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0
       THEN COVAR_SAMP(age::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(age::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE age IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'sex' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE sex IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0
       THEN COVAR_SAMP(sex::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE sex IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'cp' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE cp IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE cp IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0
       THEN COVAR_SAMP(cp::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE cp IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'trestbps' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE trestbps IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0
       THEN COVAR_SAMP(trestbps::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE trestbps IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'chol' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE chol IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE chol IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0
       THEN COVAR_SAMP(chol::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE chol IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'fbs' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE fbs IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE fbs IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0
       THEN COVAR_SAMP(fbs::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE fbs IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'restecg' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE restecg IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE restecg IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0
       THEN COVAR_SAMP(restecg::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE restecg IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thalach' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE thalach IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thalach IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0
       THEN COVAR_SAMP(thalach::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thalach IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'exang' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE exang IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE exang IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0
       THEN COVAR_SAMP(exang::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE exang IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'oldpeak' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0
       THEN COVAR_SAMP(oldpeak::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'slope' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE slope IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE slope IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0
       THEN COVAR_SAMP(slope::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE slope IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'ca' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE ca IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE ca IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0
       THEN COVAR_SAMP(ca::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE ca IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'thal' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE thal IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE thal IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0
       THEN COVAR_SAMP(thal::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thal IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'age' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND age IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND age IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE age IS NOT NULL) > 0 AND STDDEV_SAMP(age::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, age::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE age IS NOT NULL) * STDDEV_SAMP(age::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'sex' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND sex IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND sex IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE sex IS NOT NULL) > 0 AND STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, sex::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE sex IS NOT NULL) * STDDEV_SAMP(sex::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'cp' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND cp IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND cp IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE cp IS NOT NULL) > 0 AND STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, cp::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE cp IS NOT NULL) * STDDEV_SAMP(cp::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'trestbps' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND trestbps IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND trestbps IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) > 0 AND STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, trestbps::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE trestbps IS NOT NULL) * STDDEV_SAMP(trestbps::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'chol' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND chol IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND chol IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE chol IS NOT NULL) > 0 AND STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, chol::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE chol IS NOT NULL) * STDDEV_SAMP(chol::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'fbs' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND fbs IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND fbs IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE fbs IS NOT NULL) > 0 AND STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, fbs::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE fbs IS NOT NULL) * STDDEV_SAMP(fbs::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'restecg' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND restecg IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND restecg IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE restecg IS NOT NULL) > 0 AND STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, restecg::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE restecg IS NOT NULL) * STDDEV_SAMP(restecg::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'thalach' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND thalach IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND thalach IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thalach IS NOT NULL) > 0 AND STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, thalach::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thalach IS NOT NULL) * STDDEV_SAMP(thalach::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'exang' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND exang IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND exang IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE exang IS NOT NULL) > 0 AND STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, exang::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE exang IS NOT NULL) * STDDEV_SAMP(exang::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'oldpeak' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND oldpeak IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND oldpeak IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) > 0 AND STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, oldpeak::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE oldpeak IS NOT NULL) * STDDEV_SAMP(oldpeak::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'slope' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND slope IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND slope IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE slope IS NOT NULL) > 0 AND STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, slope::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE slope IS NOT NULL) * STDDEV_SAMP(slope::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'ca' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND ca IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND ca IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE ca IS NOT NULL) > 0 AND STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, ca::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE ca IS NOT NULL) * STDDEV_SAMP(ca::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'thal' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND thal IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND thal IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thal IS NOT NULL) > 0 AND STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, thal::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE thal IS NOT NULL) * STDDEV_SAMP(thal::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
UNION ALL
SELECT 'target' AS col_a, 'target' AS col_b, COUNT(*) FILTER (WHERE target IS NOT NULL AND target IS NOT NULL) AS n,
  CASE WHEN COUNT(*) FILTER (WHERE target IS NOT NULL AND target IS NOT NULL) >= 2
        AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0 AND STDDEV_SAMP(target::DOUBLE) FILTER (WHERE target IS NOT NULL) > 0
       THEN COVAR_SAMP(target::DOUBLE, target::DOUBLE) / (STDDEV_SAMP(target::DOUBLE) FILTER (WHERE target IS NOT NULL) * STDDEV_SAMP(target::DOUBLE) FILTER (WHERE target IS NOT NULL)) END AS r
FROM patients
) t
