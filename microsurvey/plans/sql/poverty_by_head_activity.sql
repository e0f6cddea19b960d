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
), act AS (
  SELECT PB010 AS ecv_year, PB030 AS indiv_id,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (1) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (1) THEN 1 ELSE 0 END END AS wage_full,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (2) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (2) THEN 1 ELSE 0 END END AS wage_part,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (3) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (3) THEN 1 ELSE 0 END END AS self_full,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (4) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (4) THEN 1 ELSE 0 END END AS self_part,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (5) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (5) THEN 1 ELSE 0 END END AS unem,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (6) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (7) THEN 1 ELSE 0 END END AS retired,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (7, 8, 9) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END END AS other_inactive
  FROM p
), hh AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, d.HB080 AS head_id
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), head AS (
  SELECT hh.ecv_year, hh.hh_id, hh.head_id,
  ad.indiv_factor AS head_indiv_factor,
  ad.birth_year AS head_birth_year,
  ad.age AS head_age,
  ad.female AS head_female,
  ad.low_job AS hh_low_job,
  ad.eu2020 AS hh_eu2020,
  ad.partner AS head_partner,
  ad.bad_health AS head_bad_health,
  ad.country_es AS head_country_es,
  ad.country_eu AS head_country_eu,
  ad.country_other AS head_country_other,
  ad.nation_es AS head_nation_es,
  ad.nation_eu AS head_nation_eu,
  ad.nation_other AS head_nation_other,
  ad.educ_none AS head_educ_none,
  ad.educ_prim AS head_educ_prim,
  ad.educ_sec_lo AS head_educ_sec_lo,
  ad.educ_sec_hi AS head_educ_sec_hi,
  ad.educ_sup AS head_educ_sup,
  ad.never_worked AS head_never_worked,
  ad.exper AS head_exper,
  ad.white_collar AS head_white_collar,
  act.wage_full / 12.0 AS head_wage_full,
  act.wage_part / 12.0 AS head_wage_part,
  act.self_full / 12.0 AS head_self_full,
  act.self_part / 12.0 AS head_self_part,
  act.unem / 12.0 AS head_unem,
  act.retired / 12.0 AS head_retired,
  act.other_inactive / 12.0 AS head_other_inactive
  FROM hh
  LEFT JOIN adults ad ON ad.ecv_year = hh.ecv_year AND ad.hh_id = hh.hh_id AND ad.indiv_id = hh.head_id
  LEFT JOIN act ON act.ecv_year = hh.ecv_year AND act.indiv_id = hh.head_id
), a AS (
  SELECT r.DB010 AS ecv_year, r.DB030 AS hh_id, r.DB090 * d.HX040 AS w,
         CASE WHEN d.HX240 <> 0 THEN d.vhRentaa / d.HX240 END AS x
  FROM hh_register r LEFT JOIN hh_detail d ON d.HB010 = r.DB010 AND d.HB030 = r.DB030
), c AS (SELECT * FROM a WHERE w > 0 AND x IS NOT NULL),
v AS (SELECT ecv_year, x, sum(w) AS vw FROM c GROUP BY ecv_year, x),
cum AS (SELECT ecv_year, x, sum(vw) OVER (PARTITION BY ecv_year ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
        sum(vw) OVER (PARTITION BY ecv_year) AS tw FROM v),
med AS (SELECT ecv_year, 0.6::DOUBLE * coalesce(min(x) FILTER (WHERE cw >= 0.5::DOUBLE * tw), max(x)) AS pov_line FROM cum GROUP BY ecv_year),
jj AS (SELECT c.*, med.pov_line, head.* EXCLUDE (ecv_year, hh_id) FROM c JOIN med USING (ecv_year)
      LEFT JOIN head ON head.ecv_year = c.ecv_year AND head.hh_id = c.hh_id)
SELECT ecv_year, CASE WHEN greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) > 0 THEN CASE WHEN coalesce(head_wage_full, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'wage_full' WHEN coalesce(head_wage_part, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'wage_part' WHEN coalesce(head_self_full, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'self_full' WHEN coalesce(head_self_part, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'self_part' WHEN coalesce(head_unem, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'unem' WHEN coalesce(head_retired, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'retired' WHEN coalesce(head_other_inactive, 0) = greatest(coalesce(head_wage_full, 0), coalesce(head_wage_part, 0), coalesce(head_self_full, 0), coalesce(head_self_part, 0), coalesce(head_unem, 0), coalesce(head_retired, 0), coalesce(head_other_inactive, 0)) THEN 'other_inactive' END END AS head_activity, sum(w) AS population,
  sum(CASE WHEN x < pov_line THEN w ELSE 0 END) / sum(w) AS pov_rate, count(*) AS n_sample
FROM jj GROUP BY ALL
