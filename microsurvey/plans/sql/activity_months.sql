WITH p AS (SELECT DISTINCT * FROM adult_detail), act AS (
  SELECT PB010 AS ecv_year, PB030 AS indiv_id,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (1) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (1) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (1) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (1) THEN 1 ELSE 0 END END AS wage_full,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (2) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (2) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (2) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (2) THEN 1 ELSE 0 END END AS wage_part,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (3) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (3) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (3) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (3) THEN 1 ELSE 0 END END AS self_full,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (4) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (4) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (4) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (4) THEN 1 ELSE 0 END END AS self_part,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (5) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (5) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (5) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (5) THEN 1 ELSE 0 END END AS unem,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (6) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (6) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (7) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (7) THEN 1 ELSE 0 END END AS retired,
    CASE WHEN PB010 < 2009 THEN CASE WHEN PL210A IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210B IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210C IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210D IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210E IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210F IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210G IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210H IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210I IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210J IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210K IN (7, 8, 9) THEN 1 ELSE 0 END + CASE WHEN PL210L IN (7, 8, 9) THEN 1 ELSE 0 END ELSE CASE WHEN PL211A IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211B IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211C IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211D IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211E IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211F IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211G IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211H IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211I IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211J IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211K IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END + CASE WHEN PL211L IN (6, 8, 9, 10, 11) THEN 1 ELSE 0 END END AS other_inactive
  FROM p
)
SELECT * FROM act
