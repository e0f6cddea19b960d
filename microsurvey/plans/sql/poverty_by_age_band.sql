WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, g.label AS region, g.label_order
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
  LEFT JOIN region_labels g ON g.code = r.DB040
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), r AS (SELECT DISTINCT * FROM person_register),
m AS (
  SELECT RB010 AS ecv_year, RB030 // 100 AS hh_id, CASE WHEN RB010 - RB080 BETWEEN 0 AND 15 THEN 'age_15' WHEN RB010 - RB080 BETWEEN 16 AND 29 THEN 'age_16_29' WHEN RB010 - RB080 BETWEEN 30 AND 44 THEN 'age_30_44' WHEN RB010 - RB080 BETWEEN 45 AND 64 THEN 'age_45_64' WHEN RB010 - RB080 BETWEEN 65 AND 89 THEN 'age_65' END AS band,
    CASE WHEN RB090 = 2 THEN 'F' WHEN RB090 = 1 THEN 'M' END AS sex
  FROM r
), gg AS (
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
), comp AS (SELECT *, m_age_15 + m_age_16_29 + m_age_30_44 + m_age_45_64 + m_age_65 AS men, f_age_15 + f_age_16_29 + f_age_30_44 + f_age_45_64 + f_age_65 AS women,
  f_age_15 + m_age_15 AS age_15, f_age_16_29 + m_age_16_29 AS age_16_29, f_age_30_44 + m_age_30_44 AS age_30_44, f_age_45_64 + m_age_45_64 AS age_45_64, f_age_65 + m_age_65 AS age_65
FROM gg), v AS (SELECT ecv_year, x, sum(w) AS vw FROM c GROUP BY ecv_year, x),
cum AS (SELECT ecv_year, x, sum(vw) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
        sum(vw) OVER (PARTITION BY ecv_year) AS tw FROM v),
med AS (SELECT ecv_year, 0.6::DOUBLE * coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS pov_line FROM cum GROUP BY ecv_year), j AS (
  SELECT c.ecv_year, c.x, med.pov_line, c.DB090, comp.* EXCLUDE (ecv_year, hh_id)
  FROM c JOIN med USING (ecv_year) LEFT JOIN comp ON comp.ecv_year = c.ecv_year AND comp.hh_id = c.hh_id
), l AS (
SELECT ecv_year, 'age_15' AS band, DB090 * age_15 AS v, x, pov_line FROM j
  UNION ALL SELECT ecv_year, 'age_16_29' AS band, DB090 * age_16_29 AS v, x, pov_line FROM j
  UNION ALL SELECT ecv_year, 'age_30_44' AS band, DB090 * age_30_44 AS v, x, pov_line FROM j
  UNION ALL SELECT ecv_year, 'age_45_64' AS band, DB090 * age_45_64 AS v, x, pov_line FROM j
  UNION ALL SELECT ecv_year, 'age_65' AS band, DB090 * age_65 AS v, x, pov_line FROM j
), bands AS (SELECT DISTINCT med.ecv_year, l.band FROM med, (SELECT DISTINCT band FROM l) l)
SELECT bands.ecv_year, bands.band, coalesce(sum(l.v), 0) AS people,
  CASE WHEN sum(l.v) <> 0 THEN sum(CASE WHEN l.x < l.pov_line THEN l.v ELSE 0 END) / sum(l.v) END AS pov_rate
FROM bands LEFT JOIN l ON l.ecv_year = bands.ecv_year AND l.band = bands.band AND l.v IS NOT NULL
GROUP BY bands.ecv_year, bands.band
