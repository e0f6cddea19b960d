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
        0.6::DOUBLE * coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS pov_line FROM cum GROUP BY ecv_year), n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM a WHERE w > 0),
p AS (SELECT c.*, CASE WHEN c.x < m.pov_line THEN 1.0 ELSE 0.0 END AS pov, m.pov_line FROM c JOIN med m USING (ecv_year)),
q AS (SELECT *, pov * (pov_line - x) / pov_line AS gap, (pov * (pov_line - x) / pov_line) * (pov * (pov_line - x) / pov_line) AS gap2 FROM p),
mu AS (SELECT ecv_year, region, sum(w) AS tw, sum(w * pov) / sum(w) AS m0, sum(w * gap) / sum(w) AS m1, sum(w * gap2) / sum(w) AS m2
       FROM q GROUP BY ecv_year, region)
SELECT q.ecv_year, q.region, any_value(q.label_order) AS label_order,
  mu.m0 AS pov, sqrt(n.n / (n.n - 1) * sum(w * w * (pov - m0) * (pov - m0))) / mu.tw AS pov_se,
  mu.m1 AS pov_gap, sqrt(n.n / (n.n - 1) * sum(w * w * (gap - m1) * (gap - m1))) / mu.tw AS pov_gap_se,
  mu.m2 AS pov_gap_sq, sqrt(n.n / (n.n - 1) * sum(w * w * (gap2 - m2) * (gap2 - m2))) / mu.tw AS pov_gap_sq_se
FROM q JOIN mu ON mu.ecv_year = q.ecv_year AND mu.region IS NOT DISTINCT FROM q.region, n
GROUP BY q.ecv_year, q.region, mu.tw, mu.m0, mu.m1, mu.m2, n.n
