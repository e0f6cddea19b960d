WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, g.label AS region, g.label_order
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
  LEFT JOIN region_labels g ON g.code = r.DB040
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL),
s AS (
  SELECT ecv_year, region, label_order, hh_id, w,
    sum(w) OVER (PARTITION BY ecv_year, region ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w * x) OVER (PARTITION BY ecv_year, region ORDER BY x, hh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cwx,
    sum(w) OVER (PARTITION BY ecv_year, region) AS tw, sum(w * x) OVER (PARTITION BY ecv_year, region) AS twx
  FROM c
)
SELECT ecv_year, region, label_order, hh_id, (cw - w / 2) / tw AS x_rank, cw / tw AS pop_share,
  CASE WHEN twx <> 0 THEN cwx / twx END AS income_share
FROM s
