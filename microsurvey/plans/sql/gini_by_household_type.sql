WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100,
         d.HX040, d.HX060, d.HX240, d.vhRentaa, d.vhRentaAIa, d.vhPobreza, d.vhMATDEP, d.HY020, d.HY022, d.HY023, d.HY022_F,
         d.HH020, d.HH021, d.HS010_F, d.HS011_F, CASE WHEN d.HX060 BETWEEN 1 AND 14 THEN 'HH_' || lpad(CAST(d.HX060 AS VARCHAR), 2, '0') END AS hh_type
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), gs AS (
  SELECT ecv_year, hh_type, x, w,
    sum(w) OVER (PARTITION BY ecv_year, hh_type ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year, hh_type) AS tw,
    sum(w * x) OVER (PARTITION BY ecv_year, hh_type) / sum(w) OVER (PARTITION BY ecv_year, hh_type) AS mu
  FROM c
), gi AS (
  SELECT ecv_year, hh_type, CASE WHEN any_value(mu) <> 0 THEN 2 * sum((w / tw) * (x - mu) * (cw - w / 2) / tw) / any_value(mu) END AS gini,
    sum(w) AS population, count(*) AS n
  FROM gs GROUP BY ecv_year, hh_type
)
SELECT ecv_year, hh_type, gini, population, n AS n_sample FROM gi
