WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100,
         d.HX040, d.HX060, d.HX240, d.vhRentaa, d.vhRentaAIa, d.vhPobreza, d.vhMATDEP, d.HY020, d.HY022, d.HY023, d.HY022_F,
         d.HH020, d.HH021, d.HS010_F, d.HS011_F, g.label AS region, g.label_order
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
  LEFT JOIN region_labels g ON g.code = r.DB040
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), c2 AS (SELECT ecv_year, hh_id, w, CASE WHEN HX240 <> 0 THEN vhRentaAIa / HX240 END AS x FROM a WHERE w > 0), gs AS (
  SELECT ecv_year, x, w,
    sum(w) OVER (PARTITION BY ecv_year ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw,
    sum(w * x) OVER (PARTITION BY ecv_year) / sum(w) OVER (PARTITION BY ecv_year) AS mu
  FROM c
), gi AS (
  SELECT ecv_year, CASE WHEN any_value(mu) <> 0 THEN 2 * sum((w / tw) * (x - mu) * (cw - w / 2) / tw) / any_value(mu) END AS gini,
    count(*) AS n
  FROM gs GROUP BY ecv_year
), gs2 AS (
  SELECT ecv_year, x, w,
    sum(w) OVER (PARTITION BY ecv_year ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw,
    sum(w * x) OVER (PARTITION BY ecv_year) / sum(w) OVER (PARTITION BY ecv_year) AS mu
  FROM (SELECT * FROM c2 WHERE x IS NOT NULL)
), gi2 AS (
  SELECT ecv_year, CASE WHEN any_value(mu) <> 0 THEN 2 * sum((w / tw) * (x - mu) * (cw - w / 2) / tw) / any_value(mu) END AS gini,
    count(*) AS n
  FROM gs2 GROUP BY ecv_year
)
SELECT gi.ecv_year, (SELECT sum(w * x) / sum(w) FROM c WHERE c.ecv_year = gi.ecv_year) AS mean_inc,
  (SELECT sum(w * x) / sum(w) FROM c2 WHERE c2.ecv_year = gi.ecv_year AND x IS NOT NULL) AS mean_inc_ir,
  gi.gini, gi2.gini AS gini_ir
FROM gi LEFT JOIN gi2 USING (ecv_year)
