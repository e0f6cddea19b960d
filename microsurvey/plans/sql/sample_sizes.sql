WITH h AS (
  SELECT r.DB010 AS year, count(*) AS households, sum(r.DB090 * d.HX040) AS population
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030 GROUP BY r.DB010
), p AS (SELECT RB010 AS year, count(DISTINCT RB030) AS persons FROM person_register GROUP BY RB010),
q AS (SELECT PB010 AS year, count(DISTINCT PB030) AS adults FROM adult_detail GROUP BY PB010)
SELECT h.year, h.households, coalesce(p.persons, 0) AS persons, coalesce(q.adults, 0) AS adults, h.population
FROM h LEFT JOIN p USING (year) LEFT JOIN q USING (year)
