WITH rep AS (
WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), design AS (SELECT * FROM a WHERE w > 0),
n AS (SELECT count(*)::DOUBLE AS n FROM design),
c AS (SELECT * FROM design WHERE x IS NOT NULL),
v AS (SELECT ecv_year, x, sum(w) AS w FROM c GROUP BY ecv_year, x),
cum AS (
  SELECT ecv_year, x,
         sum(w) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
         sum(w) OVER (PARTITION BY ecv_year) AS tw
  FROM v
), med AS (
  SELECT ecv_year, coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS inc_med FROM cum GROUP BY ecv_year
), p AS (
  SELECT c.ecv_year, c.w, c.x, m.inc_med, 0.6::DOUBLE * m.inc_med AS pov_line,
         CASE WHEN c.x < 0.6::DOUBLE * m.inc_med THEN 1.0 ELSE 0.0 END AS pov
  FROM c JOIN med m USING (ecv_year)
), q AS (
  SELECT *, pov * (pov_line - x) / pov_line AS pov_gap, (pov * (pov_line - x) / pov_line) ^ 2 AS pov_gap_sq FROM p
), mu AS (
  SELECT ecv_year, sum(w) AS tw, sum(w * x) / sum(w) AS ymean, sum(w * pov) / sum(w) AS pov,
         sum(w * pov_gap) / sum(w) AS pov_gap, sum(w * pov_gap_sq) / sum(w) AS pov_gap_sq,
         any_value(inc_med) AS inc_med, any_value(pov_line) AS pov_line
  FROM q GROUP BY ecv_year
)
SELECT q.ecv_year, mu.ymean,
       sqrt(n.n / (n.n - 1) * sum(q.w * q.w * (q.x - mu.ymean) ^ 2)) / mu.tw AS ymean_se,
       mu.inc_med, mu.pov_line,
       mu.pov, sqrt(n.n / (n.n - 1) * sum(q.w * q.w * (q.pov - mu.pov) ^ 2)) / mu.tw AS pov_se,
       mu.pov_gap, sqrt(n.n / (n.n - 1) * sum(q.w * q.w * (q.pov_gap - mu.pov_gap) ^ 2)) / mu.tw AS pov_gap_se,
       mu.pov_gap_sq, sqrt(n.n / (n.n - 1) * sum(q.w * q.w * (q.pov_gap_sq - mu.pov_gap_sq) ^ 2)) / mu.tw AS pov_gap_sq_se
FROM q JOIN mu USING (ecv_year), n
GROUP BY q.ecv_year, mu.ymean, mu.tw, mu.inc_med, mu.pov_line, mu.pov, mu.pov_gap, mu.pov_gap_sq, n.n
)
SELECT ecv_year, 'pov' AS measure, pov AS value FROM rep
UNION ALL SELECT ecv_year, 'pov_gap', pov_gap FROM rep
UNION ALL SELECT ecv_year, 'pov_gap_sq', pov_gap_sq FROM rep
