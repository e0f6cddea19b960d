WITH h AS (
  SELECT m.year, m.type, w.line FROM wave_lines w JOIN wave_manifest m ON m.filename = w.file_name WHERE w.line_no = 1
), f AS (
  SELECT year, type, unnest(string_split(line, ',')) AS cell, generate_subscripts(string_split(line, ','), 1) AS pos FROM h
)
SELECT year, type, trim(regexp_replace(trim(cell), '^"(.*)"$', '\1')) AS var, CAST(min(pos) AS INT) AS position
FROM f GROUP BY ALL
