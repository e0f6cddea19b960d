WITH a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x, r.DB090, r.DB040, r.DB100, d.*
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL), v AS (SELECT ecv_year, x, sum(w) AS w FROM c GROUP BY ecv_year, x),
cum AS (
  SELECT ecv_year, x, sum(w) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER (PARTITION BY ecv_year) AS tw
  FROM v
), ks AS (SELECT CAST(range AS INT) AS k FROM range(0, 11)),
hk AS (SELECT DISTINCT cum.ecv_year, cum.tw, ks.k, CAST(ks.k AS DOUBLE) / 10 AS p FROM cum, ks),
b AS (
  SELECT *, 1 + (tw - 1) * p AS h FROM hk
), b2 AS (
  SELECT *, greatest(floor(h), 1) AS lo, least(greatest(floor(h), 1) + 1, tw) AS hi, h - floor(h) AS f FROM b
), q AS (
  SELECT b2.ecv_year, b2.k, b2.p, b2.f,
    coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b2.ecv_year AND cum.cw >= b2.lo),
             (SELECT max(x) FROM cum WHERE cum.ecv_year = b2.ecv_year)) AS qlo,
    coalesce((SELECT min(x) FROM cum WHERE cum.ecv_year = b2.ecv_year AND cum.cw >= b2.hi),
             (SELECT max(x) FROM cum WHERE cum.ecv_year = b2.ecv_year)) AS qhi
  FROM b2
), lim AS (
  SELECT ecv_year, k, p, CASE WHEN qlo = qhi THEN qlo ELSE (1 - f) * qlo + f * qhi END AS lim FROM q
), arr AS (SELECT ecv_year, list(lim ORDER BY k) AS l FROM lim GROUP BY ecv_year),
dec AS (
  SELECT c.ecv_year, c.hh_id, c.x AS inc_cu, c.w,
    CASE WHEN c.x >= l[1] AND c.x <= l[11] THEN 1 + CAST(l[2] < c.x AS INT) + CAST(l[3] < c.x AS INT) + CAST(l[4] < c.x AS INT) + CAST(l[5] < c.x AS INT) + CAST(l[6] < c.x AS INT) + CAST(l[7] < c.x AS INT) + CAST(l[8] < c.x AS INT) + CAST(l[9] < c.x AS INT) + CAST(l[10] < c.x AS INT) END AS decile
  FROM c JOIN arr ON arr.ecv_year = c.ecv_year
), j AS (
  SELECT dec.*, g.label AS region, g.label_order FROM dec
  JOIN hh_register r ON r.DB010 = dec.ecv_year AND r.DB030 = dec.hh_id
  LEFT JOIN region_labels g ON g.code = r.DB040
  WHERE dec.decile IS NOT NULL
)
SELECT ecv_year, region, label_order, sum(CASE WHEN decile = 1 THEN w ELSE 0 END) / sum(w) AS d1_share
FROM j GROUP BY ecv_year, region, label_order
