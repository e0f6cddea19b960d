WITH dl AS (SELECT DISTINCT file_name, chunk_id, delivered_at FROM wave_lines),
d AS (SELECT *, (length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', '')) -
   length(replace(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', ''), ',', '')) + 1) AS nf FROM wave_lines WHERE line_no > 1),
h AS (SELECT file_name, chunk_id, delivered_at, (length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', '')) -
   length(replace(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '"[^"]*$', ''), ',', '')) + 1) AS ne FROM wave_lines WHERE line_no = 1),
cnt AS (SELECT file_name, chunk_id, delivered_at, count(*) AS data_lines, count(DISTINCT line) AS distinct_lines FROM d GROUP BY ALL),
bad AS (SELECT d.file_name, d.chunk_id, d.delivered_at, count(*) AS malformed FROM d JOIN h USING (file_name, chunk_id, delivered_at)
        WHERE d.nf <> h.ne GROUP BY ALL)
SELECT dl.file_name, dl.chunk_id, dl.delivered_at, coalesce(cnt.data_lines, 0) AS data_lines,
  coalesce(cnt.distinct_lines, 0) AS distinct_lines, coalesce(cnt.data_lines, 0) - coalesce(cnt.distinct_lines, 0) AS repeated_lines,
  coalesce(bad.malformed, 0) AS malformed,
  dl.delivered_at < max(dl.delivered_at) OVER (PARTITION BY dl.file_name, dl.chunk_id) AS superseded
FROM dl LEFT JOIN cnt USING (file_name, chunk_id, delivered_at) LEFT JOIN bad USING (file_name, chunk_id, delivered_at)
