-- Routing and landing steps shared by the reference queries (DuckDB).
route_hits AS (
    SELECT f.file_id, r.pipeline,
           arg_min(struct_pack(rule_order := r.rule_order, layout := r.layout, company_id := r.company_id,
                               sheet := r.sheet, header_row := r.header_row, fb := r.first_sheet_fallback),
                   r.rule_order) AS w
    FROM inbox_files f JOIN file_routes r ON contains(upper(f.file_name), upper(r.pattern))
    GROUP BY f.file_id, r.pipeline
),
stmt_lines AS (SELECT DISTINCT file_id, line_no, line_text FROM statement_lines),
n_lines AS (SELECT file_id, count(*) AS n_lines FROM stmt_lines GROUP BY file_id),
man AS (
    SELECT f.file_id, f.file_name, f.sheet_names, p.pipeline, h.w.layout AS layout, h.w.company_id AS company_id,
           h.w.rule_order AS rule_order, h.w.sheet AS rule_sheet, h.w.header_row AS rule_header,
           coalesce(n.n_lines, 0) AS n_lines,
           CASE WHEN h.w.rule_order IS NULL THEN 'unrouted'
                WHEN h.w.layout = 'skip' THEN 'skipped'
                WHEN h.w.layout = 'statement' AND coalesce(n.n_lines, 0) = 0 THEN 'unreadable'
                WHEN h.w.layout <> 'statement' AND f.sheet_names IS NULL THEN 'unreadable'
                WHEN h.w.sheet IS NOT NULL AND NOT coalesce(list_contains(f.sheet_names, h.w.sheet), false)
                     AND NOT coalesce(h.w.fb, false) THEN 'no_sheet'
                ELSE 'ok' END AS status
    FROM inbox_files f
    CROSS JOIN (VALUES ('reconcile'), ('validate')) AS p(pipeline)
    LEFT JOIN route_hits h ON h.file_id = f.file_id AND h.pipeline = p.pipeline
    LEFT JOIN n_lines n ON n.file_id = f.file_id
),
manifest AS (
    SELECT *,
           CASE WHEN status = 'ok' AND rule_sheet IS NOT NULL THEN
                CASE WHEN coalesce(list_contains(sheet_names, rule_sheet), false) THEN rule_sheet
                     ELSE sheet_names[1] END END AS sheet,
           CASE WHEN status = 'ok' THEN rule_header END AS header_row
    FROM man
),
landed AS (
    SELECT file_id, sheet, row_no, any_value(cells) AS cells, any_value(cell_types) AS cell_types
    FROM sheet_rows GROUP BY file_id, sheet, row_no
),
data_sheets AS (
    SELECT file_id, pipeline, layout, sheet, header_row FROM manifest
    WHERE status = 'ok' AND layout <> 'statement' AND sheet IS NOT NULL
    UNION ALL
    SELECT file_id, pipeline, layout, unnest(sheet_names) AS sheet, header_row FROM manifest
    WHERE status = 'ok' AND layout <> 'statement' AND sheet IS NULL
),
data_rows AS (
    SELECT d.file_id, d.pipeline, d.layout, l.sheet, l.row_no, l.cells, l.cell_types
    FROM landed l JOIN data_sheets d ON d.file_id = l.file_id AND d.sheet = l.sheet
    WHERE l.row_no > coalesce(d.header_row, -1) AND len(list_filter(l.cells, lambda x: x IS NOT NULL)) > 0
)
