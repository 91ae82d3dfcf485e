WITH
-- with: common_routing
sheets AS (
    SELECT file_id, CASE WHEN list_contains(sheet_names, 'Mapeo Ramos') THEN 'Mapeo Ramos'
                         WHEN list_contains(sheet_names, 'Mapeo') THEN 'Mapeo' END AS sheet
    FROM inbox_files
),
cols AS (
    SELECT l.file_id, l.sheet,
           list_position(list_transform(l.cells, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), 'Producto') AS p,
           list_position(list_transform(l.cells, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), 'Ramo') AS r
    FROM landed l JOIN sheets s ON s.file_id = l.file_id AND s.sheet = l.sheet
    WHERE l.row_no = 0
),
pairs AS (
    SELECT l.file_id, l.row_no, l.cells[c.p] AS product, l.cells[c.r] AS business_line
    FROM landed l JOIN cols c ON c.file_id = l.file_id AND c.sheet = l.sheet
    WHERE c.p IS NOT NULL AND c.r IS NOT NULL AND c.p > 0 AND c.r > 0 AND l.row_no > 0
)
SELECT file_id, product, arg_max(business_line, row_no) AS business_line
FROM pairs WHERE product IS NOT NULL GROUP BY file_id, product
