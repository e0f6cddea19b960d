WITH d AS (
  SELECT *, CAST((length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', '')) -
   length(replace(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', ''), ',', '')) + 1) AS INT) AS n_fields FROM wave_lines WHERE line_no > 1
), h AS (
  SELECT file_name, chunk_id, delivered_at, CAST((length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', '')) -
   length(replace(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', ''), ',', '')) + 1) AS INT) AS n_expected FROM wave_lines WHERE line_no = 1
)
SELECT d.file_name, d.chunk_id, d.delivered_at, d.line_no, d.line, d.n_fields, h.n_expected
FROM d JOIN h USING (file_name, chunk_id, delivered_at) WHERE d.n_fields <> h.n_expected
