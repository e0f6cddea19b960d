SELECT r.DB010 AS year, g.label AS region, g.label_order,
  sum(r.DB090) AS households, coalesce(sum(r.DB090 * d.HX040), 0) AS persons, count(*) AS n_sample
FROM hh_register r
LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
LEFT JOIN region_labels g ON g.code = r.DB040
GROUP BY r.DB010, g.label, g.label_order
