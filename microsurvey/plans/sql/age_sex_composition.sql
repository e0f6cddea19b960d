WITH r AS (SELECT DISTINCT * FROM person_register),
m AS (
  SELECT RB010 AS ecv_year, RB030 // 100 AS hh_id, CASE WHEN RB010 - RB080 BETWEEN 0 AND 15 THEN 'age_15' WHEN RB010 - RB080 BETWEEN 16 AND 29 THEN 'age_16_29' WHEN RB010 - RB080 BETWEEN 30 AND 44 THEN 'age_30_44' WHEN RB010 - RB080 BETWEEN 45 AND 64 THEN 'age_45_64' WHEN RB010 - RB080 BETWEEN 65 AND 89 THEN 'age_65' END AS band,
    CASE WHEN RB090 = 2 THEN 'F' WHEN RB090 = 1 THEN 'M' END AS sex
  FROM r
), g AS (
  SELECT ecv_year, hh_id,
  CASE WHEN count(CAST(sex = 'F' AND band = 'age_15' AS INT)) = count(*) THEN sum(CAST(sex = 'F' AND band = 'age_15' AS INT)) END AS f_age_15,
  CASE WHEN count(CAST(sex = 'F' AND band = 'age_16_29' AS INT)) = count(*) THEN sum(CAST(sex = 'F' AND band = 'age_16_29' AS INT)) END AS f_age_16_29,
  CASE WHEN count(CAST(sex = 'F' AND band = 'age_30_44' AS INT)) = count(*) THEN sum(CAST(sex = 'F' AND band = 'age_30_44' AS INT)) END AS f_age_30_44,
  CASE WHEN count(CAST(sex = 'F' AND band = 'age_45_64' AS INT)) = count(*) THEN sum(CAST(sex = 'F' AND band = 'age_45_64' AS INT)) END AS f_age_45_64,
  CASE WHEN count(CAST(sex = 'F' AND band = 'age_65' AS INT)) = count(*) THEN sum(CAST(sex = 'F' AND band = 'age_65' AS INT)) END AS f_age_65,
  CASE WHEN count(CAST(sex = 'M' AND band = 'age_15' AS INT)) = count(*) THEN sum(CAST(sex = 'M' AND band = 'age_15' AS INT)) END AS m_age_15,
  CASE WHEN count(CAST(sex = 'M' AND band = 'age_16_29' AS INT)) = count(*) THEN sum(CAST(sex = 'M' AND band = 'age_16_29' AS INT)) END AS m_age_16_29,
  CASE WHEN count(CAST(sex = 'M' AND band = 'age_30_44' AS INT)) = count(*) THEN sum(CAST(sex = 'M' AND band = 'age_30_44' AS INT)) END AS m_age_30_44,
  CASE WHEN count(CAST(sex = 'M' AND band = 'age_45_64' AS INT)) = count(*) THEN sum(CAST(sex = 'M' AND band = 'age_45_64' AS INT)) END AS m_age_45_64,
  CASE WHEN count(CAST(sex = 'M' AND band = 'age_65' AS INT)) = count(*) THEN sum(CAST(sex = 'M' AND band = 'age_65' AS INT)) END AS m_age_65
  FROM m GROUP BY ecv_year, hh_id
)
SELECT *, m_age_15 + m_age_16_29 + m_age_30_44 + m_age_45_64 + m_age_65 AS men, f_age_15 + f_age_16_29 + f_age_30_44 + f_age_45_64 + f_age_65 AS women,
  f_age_15 + m_age_15 AS age_15, f_age_16_29 + m_age_16_29 AS age_16_29, f_age_30_44 + m_age_30_44 AS age_30_44, f_age_45_64 + m_age_45_64 AS age_45_64, f_age_65 + m_age_65 AS age_65
FROM g
