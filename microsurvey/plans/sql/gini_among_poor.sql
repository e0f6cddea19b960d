WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100,
         d.HX040, d.HX060, d.HX240, d.vhRentaa, d.vhRentaAIa, d.vhPobreza, d.vhMATDEP, d.HY020, d.HY022, d.HY023, d.HY022_F,
         d.HH020, d.HH021, d.HS010_F, d.HS011_F, g.label AS region, g.label_order
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
  LEFT JOIN region_labels g ON g.code = r.DB040
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), v AS (SELECT ecv_year, x, sum(w) AS vw FROM c GROUP BY ecv_year, x),
cum AS (SELECT ecv_year, x, sum(vw) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
        sum(vw) OVER (PARTITION BY ecv_year) AS tw FROM v),
hh AS (SELECT DISTINCT ecv_year, tw, 1 + (tw - 1) * 0.5::DOUBLE AS h FROM cum),
b AS (SELECT *, greatest(floor(h), 1) AS lo, least(greatest(floor(h), 1) + 1, tw) AS hi, h - floor(h) AS f FROM hh),
q AS (SELECT b.ecv_year, b.f,
  coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b.ecv_year AND cum.cw >= b.lo), (SELECT max(x) FROM cum WHERE cum.ecv_year = b.ecv_year)) AS qlo,
  coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b.ecv_year AND cum.cw >= b.hi), (SELECT max(x) FROM cum WHERE cum.ecv_year = b.ecv_year)) AS qhi FROM b),
med AS (SELECT ecv_year, CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS inc_med,
        0.6 * CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS pov_line FROM q), poor AS (SELECT c.* FROM c JOIN med USING (ecv_year) WHERE c.x < med.pov_line), gs AS (
  SELECT ecv_year, x, w,
    sum(w) OVER (PARTITION BY ecv_year ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw,
    sum(w * x) OVER (PARTITION BY ecv_year) / sum(w) OVER (PARTITION BY ecv_year) AS mu
  FROM poor
), gi AS (
  SELECT ecv_year, CASE WHEN any_value(mu) <> 0 THEN 2 * sum((w / tw) * (x - mu) * (cw - w / 2) / tw) / any_value(mu) END AS gini,
    count(*) AS n
  FROM gs GROUP BY ecv_year
)
SELECT ecv_year, gini, n AS n_poor FROM gi
