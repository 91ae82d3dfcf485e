-- Files by their content and the upload each repeats (DuckDB); follows common_sales.
contents AS (
    SELECT f.file_id, list(struct_pack(n := l.row_no, c := l.cells) ORDER BY l.row_no)::VARCHAR AS content
    FROM sl_files f JOIN landed l ON l.file_id = f.file_id AND l.sheet = f.sheet AND l.row_no >= f.header_row
    GROUP BY f.file_id
    UNION ALL
    SELECT m.file_id, 'statement' || list(struct_pack(n := l.line_no, t := l.line_text) ORDER BY l.line_no)::VARCHAR
    FROM manifest m JOIN stmt_lines l ON l.file_id = m.file_id
    WHERE m.pipeline = 'reconcile' AND m.layout = 'statement' GROUP BY m.file_id
),
ranked AS (
    SELECT c.file_id, first_value(c.file_id) OVER (PARTITION BY content ORDER BY uploaded_at, c.file_id) AS original_file_id
    FROM contents c JOIN inbox_files i ON i.file_id = c.file_id
)
