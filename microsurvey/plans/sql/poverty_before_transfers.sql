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
med AS (SELECT ecv_year, coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS inc_med,
        0.6::DOUBLE * coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS pov_line FROM cum GROUP BY ecv_year), t AS (
  SELECT a.*, med.pov_line,
    CASE WHEN HY022_F = '0' THEN 0.0 WHEN HY022_F IS NOT NULL THEN HY020 - HY022 END AS tr,
    CASE WHEN HY022_F = '0' THEN 0.0 WHEN HY022_F IS NOT NULL THEN HY020 - HY023 END AS trp
  FROM a JOIN med USING (ecv_year) WHERE a.w > 0
), i AS (
  SELECT ecv_year, w, pov_line, x AS i0,
    CASE WHEN HX240 <> 0 THEN (vhRentaa - tr) / HX240 END AS i1,
    CASE WHEN HX240 <> 0 THEN (vhRentaa - trp) / HX240 END AS i2
  FROM t
)
SELECT ecv_year,
  sum(CASE WHEN i0 < pov_line THEN w WHEN i0 IS NOT NULL THEN 0 END) / sum(CASE WHEN i0 IS NOT NULL THEN w END) AS rate_after,
  sum(CASE WHEN i1 < pov_line THEN w WHEN i1 IS NOT NULL THEN 0 END) / sum(CASE WHEN i1 IS NOT NULL THEN w END) AS rate_before_other,
  sum(CASE WHEN i2 < pov_line THEN w WHEN i2 IS NOT NULL THEN 0 END) / sum(CASE WHEN i2 IS NOT NULL THEN w END) AS rate_before_all
FROM i GROUP BY ecv_year
