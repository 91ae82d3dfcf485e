WITH
-- with: common_routing
counts AS (SELECT file_id, pipeline, count(*) AS n FROM data_rows GROUP BY file_id, pipeline)
SELECT m.file_id, m.pipeline, m.layout, m.company_id, m.sheet, CAST(m.header_row AS INTEGER) AS header_row,
       m.status,
       CAST(CASE WHEN m.status <> 'ok' THEN 0
                 WHEN m.layout = 'statement' THEN m.n_lines
                 ELSE coalesce(c.n, 0) END AS BIGINT) AS n_rows
FROM manifest m LEFT JOIN counts c ON c.file_id = m.file_id AND c.pipeline = m.pipeline
