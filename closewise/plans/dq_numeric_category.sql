WITH
-- with: common_routing
-- with: common_receipts
tipo AS (
    SELECT DISTINCT c.file_id FROM rc_cells c JOIN rc_pos p ON p.file_id = c.file_id AND c.pos = p.p_type
    WHERE lower(regexp_replace(c.cell, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'tipo'
),
vals AS (SELECT DISTINCT r.file_id, r.type AS v FROM receipts r JOIN tipo t ON t.file_id = r.file_id
         WHERE r.type IS NOT NULL AND regexp_full_match(regexp_replace(r.type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+')),
agg AS (SELECT file_id, count(*) AS n, list(v ORDER BY v COLLATE "C") AS samples FROM vals GROUP BY file_id)
SELECT file_id, 5 AS rule, 'error' AS bucket, 'medium' AS severity, 'type' AS field, CAST(n AS BIGINT) AS n,
       samples, true AS auto_fixable
FROM agg
