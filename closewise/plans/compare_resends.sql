WITH
-- with: common_routing
counts AS (SELECT file_id, count(*) AS n FROM data_rows WHERE pipeline = 'reconcile' GROUP BY file_id),
rows_of AS (
    SELECT m.file_id, CASE WHEN m.status <> 'ok' THEN 0 WHEN m.layout = 'statement' THEN m.n_lines
                           ELSE coalesce(c.n, 0) END AS n_rows
    FROM manifest m LEFT JOIN counts c ON c.file_id = m.file_id WHERE m.pipeline = 'reconcile'
),
names AS (
    SELECT file_id, lower(file_name) AS name, regexp_matches(lower(file_name), '^(.*) \(2\)(\.[^.]*)$') AS resend,
           regexp_replace(lower(file_name), '^(.*) \(2\)(\.[^.]*)$', '\1\2') AS base
    FROM inbox_files
)
SELECT a.file_id AS file_a, b.file_id AS file_b, CAST(ra.n_rows AS BIGINT) AS rows_a, CAST(rb.n_rows AS BIGINT) AS rows_b,
       ra.n_rows = rb.n_rows AS same
FROM names a JOIN names b ON a.name = b.base AND NOT a.resend AND b.resend
JOIN rows_of ra ON ra.file_id = a.file_id JOIN rows_of rb ON rb.file_id = b.file_id
