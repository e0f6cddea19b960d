WITH r AS (SELECT DISTINCT * FROM person_register)
SELECT RB010 AS ecv_year, RB030 AS indiv_id, RB030 // 100 AS hh_id, RB010 - RB080 AS age
FROM r WHERE NOT EXISTS (SELECT 1 FROM adult_detail p WHERE p.PB010 = r.RB010 AND p.PB030 = r.RB030)
