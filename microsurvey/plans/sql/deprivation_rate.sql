WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL)
SELECT ecv_year, sum(CASE WHEN vhMATDEP = 1 THEN w ELSE 0 END) / sum(w) AS matdep_rate, count(*) AS n
FROM a WHERE w > 0 AND vhMATDEP IS NOT NULL GROUP BY ecv_year
