WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), m AS (SELECT ecv_year, 0.6 * median(x) AS line FROM a WHERE x IS NOT NULL GROUP BY ecv_year)
SELECT a.ecv_year, avg(CASE WHEN a.x < m.line THEN 1.0 ELSE 0.0 END) AS pov_rate
FROM a JOIN m USING (ecv_year) WHERE a.x IS NOT NULL GROUP BY a.ecv_year
