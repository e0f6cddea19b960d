SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 AS hh_weight, g.label AS hh_region,
  CASE WHEN r.DB100 = 1 THEN 1 WHEN r.DB100 IS NOT NULL THEN 0 END AS hh_urb_hi,
  CASE WHEN r.DB100 = 3 THEN 1 WHEN r.DB100 IS NOT NULL THEN 0 END AS hh_urb_lo,
  d.HX040 AS hh_size, d.HX240 AS hh_cunits,
  CASE WHEN d.HX060 BETWEEN 1 AND 14 THEN 'HH_' || lpad(CAST(d.HX060 AS VARCHAR), 2, '0') END AS hh_type,
  d.vhRentaa AS hh_inc,
  CASE WHEN d.HY022_F = '0' THEN 0.0 WHEN d.HY022_F IS NOT NULL THEN d.HY020 - d.HY022 END AS hh_tr,
  CASE WHEN d.HY022_F = '0' THEN 0.0 WHEN d.HY022_F IS NOT NULL THEN d.HY020 - d.HY023 END AS hh_trp,
  d.vhPobreza AS hh_arope, d.vhMATDEP AS hh_matdep
FROM hh_register r
LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
LEFT JOIN region_labels g ON g.code = r.DB040
