WITH p AS (SELECT DISTINCT * FROM adult_detail),
m AS (
SELECT PB010 AS y, 1 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210A ELSE PL211A END AS code FROM p
  UNION ALL SELECT PB010 AS y, 2 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210B ELSE PL211B END AS code FROM p
  UNION ALL SELECT PB010 AS y, 3 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210C ELSE PL211C END AS code FROM p
  UNION ALL SELECT PB010 AS y, 4 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210D ELSE PL211D END AS code FROM p
  UNION ALL SELECT PB010 AS y, 5 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210E ELSE PL211E END AS code FROM p
  UNION ALL SELECT PB010 AS y, 6 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210F ELSE PL211F END AS code FROM p
  UNION ALL SELECT PB010 AS y, 7 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210G ELSE PL211G END AS code FROM p
  UNION ALL SELECT PB010 AS y, 8 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210H ELSE PL211H END AS code FROM p
  UNION ALL SELECT PB010 AS y, 9 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210I ELSE PL211I END AS code FROM p
  UNION ALL SELECT PB010 AS y, 10 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210J ELSE PL211J END AS code FROM p
  UNION ALL SELECT PB010 AS y, 11 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210K ELSE PL211K END AS code FROM p
  UNION ALL SELECT PB010 AS y, 12 AS month, PB040 AS w, CASE WHEN PB010 < 2009 THEN PL210L ELSE PL211L END AS code FROM p
), s AS (
  SELECT y, month, w, code,
    CASE WHEN code = 1 THEN 'wage_full' WHEN code = 2 THEN 'wage_part' WHEN code = 3 THEN 'self_full'
         WHEN code = 4 THEN 'self_part' WHEN code = 5 THEN 'unem'
         WHEN y < 2009 AND code = 6 THEN 'retired' WHEN y >= 2009 AND code = 7 THEN 'retired'
         WHEN y < 2009 AND code IN (7, 8, 9) THEN 'other_inactive' WHEN y >= 2009 AND code IN (6, 8, 9, 10, 11) THEN 'other_inactive' END AS st
  FROM m WHERE code IS NOT NULL AND w > 0
), den AS (SELECT y, month, sum(w) AS d FROM s GROUP BY y, month),
states AS (SELECT unnest(['wage_full', 'wage_part', 'self_full', 'self_part', 'unem', 'retired', 'other_inactive']) AS state)
SELECT den.y AS ecv_year, den.month, states.state,
  coalesce((SELECT sum(w) FROM s WHERE s.y = den.y AND s.month = den.month AND s.st = states.state), 0) / den.d AS share
FROM den, states WHERE den.d > 0
