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
  SELECT c.*, med.pov_line,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 = 1 AS INT) ELSE CAST(HH021 BETWEEN 1 AND 2 AS INT) END AS own,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 BETWEEN 2 AND 3 AS INT) ELSE CAST(HH021 BETWEEN 3 AND 4 AS INT) END AS rent,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 = 4 AS INT) ELSE CAST(HH021 = 5 AS INT) END AS free
  FROM c JOIN med USING (ecv_year)
), t2 AS (
  SELECT *, CASE WHEN own = 1 THEN 'own' WHEN rent = 1 THEN 'rent' WHEN free = 1 THEN 'free' END AS tenure,
    CASE WHEN ecv_year <= 2007 THEN CAST(own = 1 AND HS010_F <> -2 AS INT)
         WHEN ecv_year <= 2010 THEN CAST(own = 1 AND HS011_F <> -2 AS INT)
         ELSE CAST(HH021 = 1 AS INT) END AS mort
  FROM t
)
SELECT ecv_year, tenure, sum(w) AS population, sum(CASE WHEN x < pov_line THEN w ELSE 0 END) / sum(w) AS pov_rate,
  sum(CASE WHEN mort = 1 THEN w WHEN mort IS NOT NULL THEN 0 END) / sum(CASE WHEN mort IS NOT NULL THEN w END) AS mortgage_share
FROM t2 GROUP BY ecv_year, tenure
