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
hh AS (SELECT DISTINCT ecv_year, tw, 1 + (tw - 1) * 0.5::DOUBLE AS h FROM cum),
b AS (SELECT *, greatest(floor(h), 1) AS lo, least(greatest(floor(h), 1) + 1, tw) AS hi, h - floor(h) AS f FROM hh),
q AS (SELECT b.ecv_year, b.f,
  coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b.ecv_year AND cum.cw >= b.lo), (SELECT max(x) FROM cum WHERE cum.ecv_year = b.ecv_year)) AS qlo,
  coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b.ecv_year AND cum.cw >= b.hi), (SELECT max(x) FROM cum WHERE cum.ecv_year = b.ecv_year)) AS qhi FROM b),
med AS (SELECT ecv_year, CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS inc_med,
        0.6 * CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS pov_line FROM q), j AS (
  SELECT c.*, comp.women, comp.men, med.inc_med, med.pov_line,
    CASE WHEN c.x < med.pov_line THEN 1.0 ELSE 0.0 END AS poor,
    CASE WHEN c.x <= med.pov_line THEN (med.pov_line - c.x) / med.pov_line ELSE 0.0 END AS gap
  FROM (SELECT * FROM a WHERE x IS NOT NULL) c JOIN med USING (ecv_year) LEFT JOIN comp ON comp.ecv_year = c.ecv_year AND comp.hh_id = c.hh_id
)
SELECT ecv_year, any_value(inc_med) AS inc_med, any_value(pov_line) AS pov_line,
  sum(CASE WHEN w > 0 THEN w * poor END) / sum(CASE WHEN w > 0 THEN w END) AS rate,
  sum(CASE WHEN DB090 * women > 0 THEN DB090 * women * poor END) / sum(CASE WHEN DB090 * women > 0 THEN DB090 * women END) AS rate_women,
  sum(CASE WHEN DB090 * men > 0 THEN DB090 * men * poor END) / sum(CASE WHEN DB090 * men > 0 THEN DB090 * men END) AS rate_men,
  sum(CASE WHEN w > 0 THEN w * gap END) / sum(CASE WHEN w > 0 THEN w END) AS gap
FROM j GROUP BY ecv_year
