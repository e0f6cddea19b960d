SELECT HB010 AS year, 'HY020' AS var, count(*) AS n_rows, count(*) FILTER (WHERE HY020_F <> '-1') AS n_filled, count(*) FILTER (WHERE HY020_F = '-1') AS n_missing, count(*) FILTER (WHERE false) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(HY020_F <> '-1', false) IS FALSE AND coalesce(HY020_F = '-1', false) IS FALSE AND coalesce(false, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE HY020_F <> '-1' AND HY020 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (HY020_F = '-1' OR false) AND HY020 IS NOT NULL) AS n_unexpected_value
FROM hh_detail GROUP BY 1
UNION ALL
SELECT HB010 AS year, 'HY022' AS var, count(*) AS n_rows, count(*) FILTER (WHERE HY022_F <> '-1') AS n_filled, count(*) FILTER (WHERE HY022_F = '-1') AS n_missing, count(*) FILTER (WHERE false) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(HY022_F <> '-1', false) IS FALSE AND coalesce(HY022_F = '-1', false) IS FALSE AND coalesce(false, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE HY022_F <> '-1' AND HY022 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (HY022_F = '-1' OR false) AND HY022 IS NOT NULL) AS n_unexpected_value
FROM hh_detail GROUP BY 1
UNION ALL
SELECT HB010 AS year, 'HY023' AS var, count(*) AS n_rows, count(*) FILTER (WHERE HY023_F <> '-1') AS n_filled, count(*) FILTER (WHERE HY023_F = '-1') AS n_missing, count(*) FILTER (WHERE false) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(HY023_F <> '-1', false) IS FALSE AND coalesce(HY023_F = '-1', false) IS FALSE AND coalesce(false, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE HY023_F <> '-1' AND HY023 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (HY023_F = '-1' OR false) AND HY023 IS NOT NULL) AS n_unexpected_value
FROM hh_detail GROUP BY 1
UNION ALL
SELECT HB010 AS year, 'HY030N' AS var, count(*) AS n_rows, count(*) FILTER (WHERE HY030N_F = 1) AS n_filled, count(*) FILTER (WHERE HY030N_F = -1) AS n_missing, count(*) FILTER (WHERE HY030N_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(HY030N_F = 1, false) IS FALSE AND coalesce(HY030N_F = -1, false) IS FALSE AND coalesce(HY030N_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE HY030N_F = 1 AND HY030N IS NULL) AS n_filled_null, count(*) FILTER (WHERE (HY030N_F = -1 OR HY030N_F = -2) AND HY030N IS NOT NULL) AS n_unexpected_value
FROM hh_detail GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB050' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB050_F = 1) AS n_filled, count(*) FILTER (WHERE RB050_F = -1) AS n_missing, count(*) FILTER (WHERE RB050_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB050_F = 1, false) IS FALSE AND coalesce(RB050_F = -1, false) IS FALSE AND coalesce(RB050_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB050_F = 1 AND RB050 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB050_F = -1 OR RB050_F = -2) AND RB050 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB220' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB220_F = 1) AS n_filled, count(*) FILTER (WHERE RB220_F = -1) AS n_missing, count(*) FILTER (WHERE RB220_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB220_F = 1, false) IS FALSE AND coalesce(RB220_F = -1, false) IS FALSE AND coalesce(RB220_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB220_F = 1 AND RB220 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB220_F = -1 OR RB220_F = -2) AND RB220 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB230' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB230_F = 1) AS n_filled, count(*) FILTER (WHERE RB230_F = -1) AS n_missing, count(*) FILTER (WHERE RB230_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB230_F = 1, false) IS FALSE AND coalesce(RB230_F = -1, false) IS FALSE AND coalesce(RB230_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB230_F = 1 AND RB230 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB230_F = -1 OR RB230_F = -2) AND RB230 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB240' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB240_F = 1) AS n_filled, count(*) FILTER (WHERE RB240_F = -1) AS n_missing, count(*) FILTER (WHERE RB240_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB240_F = 1, false) IS FALSE AND coalesce(RB240_F = -1, false) IS FALSE AND coalesce(RB240_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB240_F = 1 AND RB240 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB240_F = -1 OR RB240_F = -2) AND RB240 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB280' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB280_F = 1) AS n_filled, count(*) FILTER (WHERE RB280_F = -1) AS n_missing, count(*) FILTER (WHERE RB280_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB280_F = 1, false) IS FALSE AND coalesce(RB280_F = -1, false) IS FALSE AND coalesce(RB280_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB280_F = 1 AND RB280 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB280_F = -1 OR RB280_F = -2) AND RB280 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT RB010 AS year, 'RB290' AS var, count(*) AS n_rows, count(*) FILTER (WHERE RB290_F = 1) AS n_filled, count(*) FILTER (WHERE RB290_F = -1) AS n_missing, count(*) FILTER (WHERE RB290_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(RB290_F = 1, false) IS FALSE AND coalesce(RB290_F = -1, false) IS FALSE AND coalesce(RB290_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE RB290_F = 1 AND RB290 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (RB290_F = -1 OR RB290_F = -2) AND RB290 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM person_register) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PB190' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PB190_F = 1) AS n_filled, count(*) FILTER (WHERE PB190_F = -1) AS n_missing, count(*) FILTER (WHERE PB190_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PB190_F = 1, false) IS FALSE AND coalesce(PB190_F = -1, false) IS FALSE AND coalesce(PB190_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PB190_F = 1 AND PB190 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PB190_F = -1 OR PB190_F = -2) AND PB190 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PB200' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PB200_F = 1) AS n_filled, count(*) FILTER (WHERE PB200_F = -1) AS n_missing, count(*) FILTER (WHERE PB200_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PB200_F = 1, false) IS FALSE AND coalesce(PB200_F = -1, false) IS FALSE AND coalesce(PB200_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PB200_F = 1 AND PB200 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PB200_F = -1 OR PB200_F = -2) AND PB200 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PB210' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PB210_F = 1) AS n_filled, count(*) FILTER (WHERE PB210_F = -1) AS n_missing, count(*) FILTER (WHERE PB210_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PB210_F = 1, false) IS FALSE AND coalesce(PB210_F = -1, false) IS FALSE AND coalesce(PB210_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PB210_F = 1 AND PB210 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PB210_F = -1 OR PB210_F = -2) AND PB210 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PB220A' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PB220A_F = 1) AS n_filled, count(*) FILTER (WHERE PB220A_F = -1) AS n_missing, count(*) FILTER (WHERE PB220A_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PB220A_F = 1, false) IS FALSE AND coalesce(PB220A_F = -1, false) IS FALSE AND coalesce(PB220A_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PB220A_F = 1 AND PB220A IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PB220A_F = -1 OR PB220A_F = -2) AND PB220A IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PE040' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PE040_F = 1) AS n_filled, count(*) FILTER (WHERE PE040_F = -1) AS n_missing, count(*) FILTER (WHERE PE040_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PE040_F = 1, false) IS FALSE AND coalesce(PE040_F = -1, false) IS FALSE AND coalesce(PE040_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PE040_F = 1 AND PE040 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PE040_F = -1 OR PE040_F = -2) AND PE040 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PL200' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PL200_F = 1) AS n_filled, count(*) FILTER (WHERE PL200_F = -1) AS n_missing, count(*) FILTER (WHERE PL200_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PL200_F = 1, false) IS FALSE AND coalesce(PL200_F = -1, false) IS FALSE AND coalesce(PL200_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PL200_F = 1 AND PL200 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PL200_F = -1 OR PL200_F = -2) AND PL200 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
UNION ALL
SELECT PB010 AS year, 'PH010' AS var, count(*) AS n_rows, count(*) FILTER (WHERE PH010_F = 1) AS n_filled, count(*) FILTER (WHERE PH010_F = -1) AS n_missing, count(*) FILTER (WHERE PH010_F = -2) AS n_not_applicable,
  count(*) FILTER (WHERE coalesce(PH010_F = 1, false) IS FALSE AND coalesce(PH010_F = -1, false) IS FALSE AND coalesce(PH010_F = -2, false) IS FALSE) AS n_no_flag,
  count(*) FILTER (WHERE PH010_F = 1 AND PH010 IS NULL) AS n_filled_null, count(*) FILTER (WHERE (PH010_F = -1 OR PH010_F = -2) AND PH010 IS NOT NULL) AS n_unexpected_value
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1
