WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), v AS (SELECT ecv_year, x, sum(w) AS w FROM c GROUP BY ecv_year, x),
cum AS (
  SELECT ecv_year, x, sum(w) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw
  FROM v
), ks AS (SELECT CAST(range AS INT) AS k FROM range(0, 11)),
hk AS (SELECT DISTINCT cum.ecv_year, cum.tw, ks.k, CAST(ks.k AS DOUBLE) / 10 AS p FROM cum, ks),
b AS (
  SELECT *, 1 + (tw - 1) * p AS h FROM hk
), b2 AS (
  SELECT *, greatest(floor(h), 1) AS lo, least(greatest(floor(h), 1) + 1, tw) AS hi, h - floor(h) AS f FROM b
), q AS (
  SELECT b2.ecv_year, b2.k, b2.p, b2.f,
    coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b2.ecv_year AND cum.cw >= b2.lo),
             (SELECT max(x) FROM cum WHERE cum.ecv_year = b2.ecv_year)) AS qlo,
    coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b2.ecv_year AND cum.cw >= b2.hi),
             (SELECT max(x) FROM cum WHERE cum.ecv_year = b2.ecv_year)) AS qhi
  FROM b2
), lim AS (
  SELECT ecv_year, k, p, CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS lim FROM q
), arr AS (SELECT ecv_year, list(lim ORDER BY k) AS l FROM lim GROUP BY ecv_year),
dec AS (
  SELECT c.ecv_year, c.hh_id, c.x AS inc_cu, c.w,
    CASE WHEN c.x >= l[1] AND c.x <= l[11] THEN 1 + CAST(l[2] < c.x AS INT) + CAST(l[3] < c.x AS INT) + CAST(l[4] < c.x AS INT) + CAST(l[5] < c.x AS INT) + CAST(l[6] < c.x AS INT) + CAST(l[7] < c.x AS INT) + CAST(l[8] < c.x AS INT) + CAST(l[9] < c.x AS INT) + CAST(l[10] < c.x AS INT) END AS decile
  FROM c JOIN arr ON arr.ecv_year = c.ecv_year
), r AS (SELECT DISTINCT * FROM person_register),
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
FROM gg), j AS (
  SELECT dec.ecv_year, dec.decile, c.DB090 * comp.women AS fw, c.DB090 * comp.men AS mw
  FROM dec JOIN c ON c.ecv_year = dec.ecv_year AND c.hh_id = dec.hh_id
  LEFT JOIN comp ON comp.ecv_year = dec.ecv_year AND comp.hh_id = dec.hh_id
  WHERE dec.decile IS NOT NULL
), per AS (SELECT ecv_year, decile, sum(fw) AS fw, sum(mw) AS mw FROM j GROUP BY ecv_year, decile)
SELECT ecv_year, decile, fw / sum(fw) OVER (PARTITION BY ecv_year) AS women_share, mw / sum(mw) OVER (PARTITION BY ecv_year) AS men_share
FROM per
