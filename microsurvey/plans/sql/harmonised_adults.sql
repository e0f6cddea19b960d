WITH p AS (SELECT DISTINCT * FROM adult_detail), r AS (SELECT DISTINCT * FROM person_register),
j AS (
  SELECT p.*, r.RB050, r.RB080, r.RB090, r.vrLOWJOB, r.vrEU2020, r.RB280, r.RB290
  FROM p LEFT JOIN r ON r.RB010 = p.PB010 AND r.RB030 = p.PB030
), k AS (
  SELECT *,
    CASE WHEN PB010 < 2021 THEN PB210 ELSE RB280 END AS country,
    CASE WHEN PB010 < 2021 THEN PB220A ELSE RB290 END AS nation,
    CASE WHEN PB010 < 2014 AND PE040_F = -2 THEN 0
         WHEN PB010 < 2014 THEN PE040
         WHEN PB010 < 2021 THEN floor(PE040 / 100)
         ELSE floor(PE041 / 100) END AS educ_v,
    CASE WHEN PB010 < 2021 THEN CAST(PL015 = 2 AS INT) ELSE CAST(PL016 = 1 AS INT) END AS nw,
    CASE WHEN PB010 < 2011 THEN PL050 WHEN PB010 < 2021 THEN PL051 ELSE coalesce(PL051A, PL051B) END AS occ
  FROM j
), adults AS (
  SELECT PB010 AS ecv_year, PB030 AS indiv_id, PB030 // 100 AS hh_id, PB040 AS adult_factor, RB050 AS indiv_factor,
    RB080 AS birth_year, PB010 - RB080 AS age, CAST(RB090 = 2 AS INT) AS female,
    CASE WHEN vrLOWJOB <> 9 THEN vrLOWJOB END AS low_job, vrEU2020 AS eu2020,
    CAST(PB190 = 2 OR PB200 = 1 OR PB200 = 2 AS INT) AS partner, CAST(PH010 = 4 OR PH010 = 5 AS INT) AS bad_health,
    CAST(country = 1 AS INT) AS country_es, CAST(country = 2 AS INT) AS country_eu, CAST(country > 2 AS INT) AS country_other,
    CAST(nation = 1 AS INT) AS nation_es, CAST(nation = 2 AS INT) AS nation_eu, CAST(nation > 2 AS INT) AS nation_other,
    CAST(educ_v AS INT) AS educ, CAST(educ_v = 0 AS INT) AS educ_none, CAST(educ_v = 1 AS INT) AS educ_prim,
    CAST(educ_v = 2 AS INT) AS educ_sec_lo, CAST(educ_v = 3 OR educ_v = 4 AS INT) AS educ_sec_hi,
    CAST(educ_v = 5 AS INT) AS educ_sup, nw AS never_worked,
    CASE WHEN nw = 1 THEN 0 WHEN nw = 0 THEN PL200 END AS exper,
    CAST(occ BETWEEN 10 AND 39 AS INT) AS white_collar
  FROM k
)
SELECT * FROM adults
