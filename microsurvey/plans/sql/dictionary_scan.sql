WITH l AS (
  SELECT kind, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM variable_dictionary WHERE line_no <> 1
), a AS (
  SELECT kind, line_no,
    regexp_replace(CASE WHEN strpos(t, ',') > 0 THEN substr(t, 1, strpos(t, ',') - 1) ELSE t END, '^\s+|\s+$', '', 'g') AS var,
    regexp_replace(CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) ELSE '' END, '^\s+|\s+$', '', 'g') AS code
  FROM l WHERE t <> '' AND NOT starts_with(t, '#')
)
SELECT kind, var, code,
  CASE WHEN ends_with(var, '030') OR var IN ('RB220', 'RB230', 'RB240') THEN 'bigint'
       WHEN code = 'i' THEN 'int' WHEN code = 'd' THEN 'double' WHEN code = 'c' THEN 'string' WHEN code = '' THEN 'bigint' END AS spark_type,
  CAST(row_number() OVER (PARTITION BY kind ORDER BY line_no) AS INT) AS position
FROM a
