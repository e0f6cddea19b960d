WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), s AS (
  SELECT ecv_year, x, w,
    sum(w) OVER (PARTITION BY ecv_year ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw,
    sum(w * x) OVER (PARTITION BY ecv_year) / sum(w) OVER (PARTITION BY ecv_year) AS mu
  FROM c
)
SELECT ecv_year, CASE WHEN any_value(mu) <> 0 THEN 2 * sum((w / tw) * (x - mu) * (cw - w / 2) / tw) / any_value(mu) END AS gini
FROM s GROUP BY ecv_year
