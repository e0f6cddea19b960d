WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM a WHERE w > 0),
g AS (SELECT c.*, l.label AS region, l.label_order FROM c LEFT JOIN region_labels l ON l.code = c.DB040),
m AS (SELECT ecv_year, region, any_value(label_order) AS label_order, sum(w) AS tw, sum(w * x) / sum(w) AS mu, count(*) AS k
      FROM g GROUP BY ecv_year, region)
SELECT m.ecv_year, m.region, m.label_order, m.tw AS population, m.mu AS mean_inc,
  sqrt(n.n / (n.n - 1) * sum(g.w * g.w * (g.x - m.mu) * (g.x - m.mu))) / m.tw AS se, m.k AS n_sample
FROM g JOIN m ON m.ecv_year = g.ecv_year AND m.region IS NOT DISTINCT FROM g.region, n
GROUP BY m.ecv_year, m.region, m.label_order, m.tw, m.mu, m.k, n.n
