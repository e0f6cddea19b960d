WITH h AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, d.HH020, d.HH021, d.HS010_F, d.HS011_F
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), t AS (
  SELECT *,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 = 1 AS INT) ELSE CAST(HH021 BETWEEN 1 AND 2 AS INT) END AS own,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 BETWEEN 2 AND 3 AS INT) ELSE CAST(HH021 BETWEEN 3 AND 4 AS INT) END AS rent,
    CASE WHEN ecv_year <= 2010 THEN CAST(HH020 = 4 AS INT) ELSE CAST(HH021 = 5 AS INT) END AS free
  FROM h
)
SELECT ecv_year, hh_id, own AS hh_house_own, rent AS hh_house_rent, free AS hh_house_free,
  CASE WHEN ecv_year <= 2007 THEN CAST(own = 1 AND HS010_F <> -2 AS INT)
       WHEN ecv_year <= 2010 THEN CAST(own = 1 AND HS011_F <> -2 AS INT)
       ELSE CAST(HH021 = 1 AS INT) END AS hh_mortgage
FROM t
