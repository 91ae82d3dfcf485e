WITH
-- with: common_routing
firsts AS (
    SELECT f.file_id, max(l.row_no) + 1 AS n_rows, max(len(l.cells)) AS n_cols
    FROM inbox_files f JOIN landed l ON l.file_id = f.file_id AND l.sheet = f.sheet_names[1]
    GROUP BY f.file_id
),
routed AS (
    SELECT m.file_id, c.legal_name FROM manifest m JOIN companies c ON c.company_id = m.company_id
    WHERE m.pipeline = 'reconcile'
)
SELECT f.file_id, CAST(f.size_bytes // 1024 AS BIGINT) AS size_kb,
       CAST(CASE WHEN f.sheet_names IS NULL THEN 0 ELSE len(f.sheet_names) END AS INTEGER) AS n_sheets,
       f.sheet_names[1] AS first_sheet,
       CAST(coalesce(x.n_rows, 0) AS BIGINT) AS first_sheet_rows, CAST(coalesce(x.n_cols, 0) AS INTEGER) AS first_sheet_cols,
       r.legal_name AS company
FROM inbox_files f LEFT JOIN firsts x ON x.file_id = f.file_id LEFT JOIN routed r ON r.file_id = f.file_id
