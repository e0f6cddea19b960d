WITH r AS (SELECT DISTINCT * FROM person_register),
m AS (SELECT RB010 AS ecv_year, RB030 // 100 AS hh_id, RB010 - RB080 AS age FROM r)
SELECT ecv_year, hh_id,
  CASE WHEN count(age) = count(*) THEN avg(age) END AS hh_mean_age,
  CASE WHEN count(age) = count(*) THEN sum(CAST(age < 5 AS INT)) END AS hh_n_lt5,
  CASE WHEN count(age) = count(*) THEN sum(CAST(age >= 5 AND age < 15 AS INT)) END AS hh_n_5_14,
  CASE WHEN count(age) = count(*) THEN sum(CAST(age >= 65 AS INT)) END AS hh_n_ge_65
FROM m GROUP BY ecv_year, hh_id
