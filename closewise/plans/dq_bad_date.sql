WITH
-- with: common_routing
-- with: common_receipts
cols AS (SELECT DISTINCT file_id, pos FROM rc_per_header WHERE field = 'date_check'),
names AS (SELECT file_id, pos, regexp_replace(cell, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM rc_cells),
cells AS (SELECT r.file_id, r.row_no, c.pos, r.cells[c.pos + 1] AS v FROM rc_rows r JOIN cols c ON c.file_id = r.file_id),
bad AS (
    SELECT * FROM cells WHERE v IS NOT NULL AND (
        CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
             WHEN regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v, '%d/%m/%Y') END) IS NULL
),
agg AS (SELECT file_id, pos, count(*) AS n, list(v ORDER BY row_no)[1:5] AS samples FROM bad GROUP BY file_id, pos)
SELECT a.file_id, 15 AS rule, 'error' AS bucket, 'medium' AS severity, n2.name AS field, CAST(a.n AS BIGINT) AS n,
       a.samples, true AS auto_fixable
FROM agg a JOIN names n2 ON n2.file_id = a.file_id AND n2.pos = a.pos
