-- Mean, population std and safe scale of each heart feature.
SELECT 'age' AS feature, COUNT(age) AS n, AVG(age::DOUBLE) AS mean, STDDEV_POP(age::DOUBLE) AS std, CASE WHEN STDDEV_POP(age::DOUBLE) > 0 THEN STDDEV_POP(age::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'sex' AS feature, COUNT(sex) AS n, AVG(sex::DOUBLE) AS mean, STDDEV_POP(sex::DOUBLE) AS std, CASE WHEN STDDEV_POP(sex::DOUBLE) > 0 THEN STDDEV_POP(sex::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'cp' AS feature, COUNT(cp) AS n, AVG(cp::DOUBLE) AS mean, STDDEV_POP(cp::DOUBLE) AS std, CASE WHEN STDDEV_POP(cp::DOUBLE) > 0 THEN STDDEV_POP(cp::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'trestbps' AS feature, COUNT(trestbps) AS n, AVG(trestbps::DOUBLE) AS mean, STDDEV_POP(trestbps::DOUBLE) AS std, CASE WHEN STDDEV_POP(trestbps::DOUBLE) > 0 THEN STDDEV_POP(trestbps::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'chol' AS feature, COUNT(chol) AS n, AVG(chol::DOUBLE) AS mean, STDDEV_POP(chol::DOUBLE) AS std, CASE WHEN STDDEV_POP(chol::DOUBLE) > 0 THEN STDDEV_POP(chol::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'fbs' AS feature, COUNT(fbs) AS n, AVG(fbs::DOUBLE) AS mean, STDDEV_POP(fbs::DOUBLE) AS std, CASE WHEN STDDEV_POP(fbs::DOUBLE) > 0 THEN STDDEV_POP(fbs::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'restecg' AS feature, COUNT(restecg) AS n, AVG(restecg::DOUBLE) AS mean, STDDEV_POP(restecg::DOUBLE) AS std, CASE WHEN STDDEV_POP(restecg::DOUBLE) > 0 THEN STDDEV_POP(restecg::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'thalach' AS feature, COUNT(thalach) AS n, AVG(thalach::DOUBLE) AS mean, STDDEV_POP(thalach::DOUBLE) AS std, CASE WHEN STDDEV_POP(thalach::DOUBLE) > 0 THEN STDDEV_POP(thalach::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'exang' AS feature, COUNT(exang) AS n, AVG(exang::DOUBLE) AS mean, STDDEV_POP(exang::DOUBLE) AS std, CASE WHEN STDDEV_POP(exang::DOUBLE) > 0 THEN STDDEV_POP(exang::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'oldpeak' AS feature, COUNT(oldpeak) AS n, AVG(oldpeak::DOUBLE) AS mean, STDDEV_POP(oldpeak::DOUBLE) AS std, CASE WHEN STDDEV_POP(oldpeak::DOUBLE) > 0 THEN STDDEV_POP(oldpeak::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'slope' AS feature, COUNT(slope) AS n, AVG(slope::DOUBLE) AS mean, STDDEV_POP(slope::DOUBLE) AS std, CASE WHEN STDDEV_POP(slope::DOUBLE) > 0 THEN STDDEV_POP(slope::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'ca' AS feature, COUNT(ca) AS n, AVG(ca::DOUBLE) AS mean, STDDEV_POP(ca::DOUBLE) AS std, CASE WHEN STDDEV_POP(ca::DOUBLE) > 0 THEN STDDEV_POP(ca::DOUBLE) ELSE 1.0 END AS scale FROM patients
UNION ALL
SELECT 'thal' AS feature, COUNT(thal) AS n, AVG(thal::DOUBLE) AS mean, STDDEV_POP(thal::DOUBLE) AS std, CASE WHEN STDDEV_POP(thal::DOUBLE) > 0 THEN STDDEV_POP(thal::DOUBLE) ELSE 1.0 END AS scale FROM patients
