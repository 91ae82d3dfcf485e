-- Product lookups of all workbooks and the line that most files give a product (DuckDB); follows common_routing.
lu_sheets AS (
    SELECT file_id, CASE WHEN list_contains(sheet_names, 'Mapeo Ramos') THEN 'Mapeo Ramos'
                         WHEN list_contains(sheet_names, 'Mapeo') THEN 'Mapeo' END AS sheet
    FROM inbox_files
),
lu_cols AS (
    SELECT l.file_id, l.sheet,
           list_position(list_transform(l.cells, lambda c: trim(c, E' \t\n\r ')), 'Producto') AS p,
           list_position(list_transform(l.cells, lambda c: trim(c, E' \t\n\r ')), 'Ramo') AS r
    FROM landed l JOIN lu_sheets s ON s.file_id = l.file_id AND s.sheet = l.sheet WHERE l.row_no = 0
),
lookup AS (
    SELECT l.file_id, l.cells[c.p] AS product, arg_max(struct_pack(v := l.cells[c.r]), l.row_no).v AS business_line
    FROM landed l JOIN lu_cols c ON c.file_id = l.file_id AND c.sheet = l.sheet
    WHERE c.p > 0 AND c.r > 0 AND l.row_no > 0 AND l.cells[c.p] IS NOT NULL
    GROUP BY ALL
)
