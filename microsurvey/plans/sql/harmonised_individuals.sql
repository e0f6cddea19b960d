WITH r AS (SELECT DISTINCT * FROM person_register),
p AS (SELECT DISTINCT PB010, PB030 FROM adult_detail)
SELECT r.RB010 AS ecv_year, r.RB030 AS indiv_id, r.RB030 // 100 AS hh_id, r.RB050 AS indiv_factor,
  r.RB080 AS birth_year, r.RB010 - r.RB080 AS age, CAST(r.RB090 = 2 AS INT) AS female,
  CASE WHEN r.vrLOWJOB <> 9 THEN r.vrLOWJOB END AS low_job, r.vrEU2020 AS eu2020,
  CASE WHEN p.PB030 IS NULL THEN 1 ELSE 0 END AS child
FROM r LEFT JOIN p ON p.PB010 = r.RB010 AND p.PB030 = r.RB030
