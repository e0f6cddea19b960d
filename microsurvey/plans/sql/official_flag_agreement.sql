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
        0.6::DOUBLE * coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS pov_line FROM cum GROUP BY ecv_year)
SELECT c.ecv_year, count(*) AS n,
  sum(CASE WHEN c.x < med.pov_line THEN c.w ELSE 0 END) / sum(c.w) AS computed_rate,
  sum(CASE WHEN c.vhPobreza = 1 THEN c.w ELSE 0 END) / sum(c.w) AS official_rate,
  sum(CASE WHEN (c.x < med.pov_line) = (c.vhPobreza = 1) THEN c.w ELSE 0 END) / sum(c.w) AS agreement,
  count(*) FILTER (WHERE (c.x < med.pov_line) <> (c.vhPobreza = 1)) AS n_disagree
FROM c JOIN med USING (ecv_year) WHERE c.vhPobreza IS NOT NULL GROUP BY c.ecv_year
