WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB090 * d.HX040 AS w, CASE WHEN d.HX040 <> 0 THEN d.vhRentaa / d.HX040 END AS x
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), v AS (SELECT ecv_year, x, sum(w) AS w FROM a WHERE w > 0 AND x IS NOT NULL GROUP BY ecv_year, x),
cum AS (
  SELECT ecv_year, x, sum(w) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw
  FROM v
)
SELECT ecv_year,
  coalesce(min(x) FILTER (WHERE cw >= CAST(0 AS DOUBLE) / 10 * tw), max(x)) AS q0,
  coalesce(min(x) FILTER (WHERE cw >= CAST(1 AS DOUBLE) / 10 * tw), max(x)) AS q1,
  coalesce(min(x) FILTER (WHERE cw >= CAST(2 AS DOUBLE) / 10 * tw), max(x)) AS q2,
  coalesce(min(x) FILTER (WHERE cw >= CAST(3 AS DOUBLE) / 10 * tw), max(x)) AS q3,
  coalesce(min(x) FILTER (WHERE cw >= CAST(4 AS DOUBLE) / 10 * tw), max(x)) AS q4,
  coalesce(min(x) FILTER (WHERE cw >= CAST(5 AS DOUBLE) / 10 * tw), max(x)) AS q5,
  coalesce(min(x) FILTER (WHERE cw >= CAST(6 AS DOUBLE) / 10 * tw), max(x)) AS q6,
  coalesce(min(x) FILTER (WHERE cw >= CAST(7 AS DOUBLE) / 10 * tw), max(x)) AS q7,
  coalesce(min(x) FILTER (WHERE cw >= CAST(8 AS DOUBLE) / 10 * tw), max(x)) AS q8,
  coalesce(min(x) FILTER (WHERE cw >= CAST(9 AS DOUBLE) / 10 * tw), max(x)) AS q9,
  coalesce(min(x) FILTER (WHERE cw >= CAST(10 AS DOUBLE) / 10 * tw), max(x)) AS q10
FROM cum GROUP BY ecv_year
