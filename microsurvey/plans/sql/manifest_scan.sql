WITH l AS (SELECT file_name, count(DISTINCT chunk_id) AS n_chunks,
  count(DISTINCT (chunk_id, delivered_at)) AS n_deliveries, max(delivered_at) AS last_delivered_at
  FROM wave_lines GROUP BY file_name)
SELECT m.year, m.type, m.filename, coalesce(l.n_chunks, 0) AS n_chunks, coalesce(l.n_deliveries, 0) AS n_deliveries,
  l.last_delivered_at, coalesce(l.n_chunks, 0) > 0 AS delivered
FROM wave_manifest m LEFT JOIN l ON l.file_name = m.filename
