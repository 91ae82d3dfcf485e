WITH
-- with: common_routing
-- with: common_receipts
lk_sheets AS (
    SELECT file_id, CASE WHEN list_contains(sheet_names, 'Mapeo Ramos') THEN 'Mapeo Ramos'
                         WHEN list_contains(sheet_names, 'Mapeo') THEN 'Mapeo' END AS sheet
    FROM inbox_files
),
lk_cols AS (
    SELECT l.file_id, l.sheet,
           list_position(list_transform(l.cells, lambda c: regexp_replace(c, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'Producto') AS p,
           list_position(list_transform(l.cells, lambda c: regexp_replace(c, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'Ramo') AS r
    FROM landed l JOIN lk_sheets s ON s.file_id = l.file_id AND s.sheet = l.sheet WHERE l.row_no = 0
),
lk_files AS (SELECT DISTINCT file_id FROM lk_cols WHERE p > 0 AND r > 0),
lk_products AS (
    SELECT DISTINCT l.file_id, l.cells[c.p] AS product FROM landed l
    JOIN lk_cols c ON c.file_id = l.file_id AND c.sheet = l.sheet
    WHERE c.p > 0 AND c.r > 0 AND l.row_no > 0 AND l.cells[c.p] IS NOT NULL
),
prod_col AS (
    SELECT file_id, list_position(list_transform(cells, lambda c: regexp_replace(c, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'Producto') AS p
    FROM rc_header
),
prods AS (
    SELECT DISTINCT r.file_id, r.cells[c.p] AS v FROM rc_rows r JOIN prod_col c ON c.file_id = r.file_id
    JOIN lk_files f ON f.file_id = r.file_id WHERE c.p > 0 AND r.cells[c.p] IS NOT NULL
),
missing AS (SELECT * FROM prods p WHERE NOT EXISTS (
    SELECT 1 FROM lk_products k WHERE k.file_id = p.file_id AND k.product = p.v)),
agg AS (SELECT file_id, count(*) AS n, list(v ORDER BY v COLLATE "C")[1:10] AS samples FROM missing GROUP BY file_id)
SELECT file_id, 1 AS rule, 'error' AS bucket, 'medium' AS severity, 'product' AS field, CAST(n AS BIGINT) AS n,
       samples, false AS auto_fixable
FROM agg
