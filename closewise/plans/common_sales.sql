-- Sales files, exact header positions, month rules and row measures (DuckDB); follows common_routing.
sl_files AS (
    SELECT file_id, layout, sheet, header_row, company_id FROM manifest
    WHERE pipeline = 'reconcile' AND status = 'ok' AND layout IN ('L1', 'L2', 'L3', 'L4', 'L5', 'L6', 'L7')
),
sl_header AS (
    SELECT f.file_id, f.layout, l.cells FROM landed l
    JOIN sl_files f ON f.file_id = l.file_id AND f.sheet = l.sheet AND l.row_no = f.header_row
),
sl_cells AS (SELECT file_id, layout, unnest(cells) AS cell, unnest(range(len(cells))) AS pos FROM sl_header),
sl_map AS (SELECT DISTINCT ON (layout, field, header_rank) layout, field, header, header_rank FROM column_map),
sl_hits AS (
    SELECT c.file_id, m.field, m.header, m.header_rank, min(c.pos) AS pos
    FROM sl_cells c JOIN sl_map m ON m.layout = c.layout AND m.header = c.cell GROUP BY ALL
),
sl_spec AS (
    SELECT file_id,
           list(pos ORDER BY header_rank) FILTER (WHERE field = 'income') AS inc,
           list(pos ORDER BY header_rank) FILTER (WHERE field = 'ceded') AS ced,
           list(pos ORDER BY header_rank) FILTER (WHERE field = 'ceded_fallback') AS fb,
           arg_min(pos, header_rank) FILTER (WHERE field = 'company_code') AS p_code,
           arg_min(pos, header_rank) FILTER (WHERE field = 'month') AS p_month,
           arg_min(header, header_rank) FILTER (WHERE field = 'month') AS h_month,
           arg_min(pos, header_rank) FILTER (WHERE field = 'month_first') AS p_first,
           arg_min(header, header_rank) FILTER (WHERE field = 'month_first') AS h_first,
           arg_min(pos, header_rank) FILTER (WHERE field = 'month_fallback') AS p_fallback,
           arg_min(header, header_rank) FILTER (WHERE field = 'month_fallback') AS h_fallback
    FROM sl_hits GROUP BY file_id
),
sl_rows AS (
    SELECT d.file_id, d.row_no, d.cells, f.layout, f.company_id, s.*
    EXCLUDE (file_id)
    FROM data_rows d JOIN sl_files f ON f.file_id = d.file_id AND d.pipeline = 'reconcile'
    LEFT JOIN sl_spec s ON s.file_id = d.file_id
),
sl_dates AS (
    SELECT r.file_id, h.header_rank, h.header, h.pos,
           count(*) FILTER (WHERE (CASE WHEN regexp_full_match(r.cells[h.pos + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                                        THEN try_strptime(r.cells[h.pos + 1], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                                        WHEN regexp_full_match(r.cells[h.pos + 1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                        THEN try_strptime(r.cells[h.pos + 1], '%d/%m/%Y') END) IS NOT NULL) AS n_ok
    FROM sl_rows r JOIN sl_hits h ON h.file_id = r.file_id AND h.field = 'month_date'
    WHERE r.p_first IS NULL AND r.p_month IS NULL
    GROUP BY ALL
),
sl_prof AS (
    SELECT file_id, count(*) AS n_rows, coalesce(bool_or(contains(cells[p_month + 1], '/')), false) AS any_slash
    FROM sl_rows GROUP BY file_id
),
sl_pick AS (
    SELECT d.file_id, arg_min(d.pos, d.header_rank) AS p_date, arg_min(d.header, d.header_rank) AS h_date
    FROM sl_dates d JOIN sl_prof p ON p.file_id = d.file_id WHERE d.n_ok * 2 > p.n_rows GROUP BY d.file_id
),
sl_rule AS (
    SELECT s.file_id,
           CASE WHEN s.p_first IS NOT NULL THEN 'first'
                WHEN s.p_month IS NOT NULL THEN CASE WHEN p.any_slash THEN 'slash' ELSE 'number' END
                WHEN k.p_date IS NOT NULL THEN 'date'
                WHEN s.p_fallback IS NOT NULL THEN 'fallback' END AS kind,
           CASE WHEN s.p_first IS NOT NULL THEN s.p_first WHEN s.p_month IS NOT NULL THEN s.p_month
                WHEN k.p_date IS NOT NULL THEN k.p_date ELSE s.p_fallback END AS p_period,
           CASE WHEN s.p_first IS NOT NULL THEN s.h_first WHEN s.p_month IS NOT NULL THEN s.h_month
                WHEN k.p_date IS NOT NULL THEN k.h_date ELSE s.h_fallback END AS source
    FROM sl_files f LEFT JOIN sl_spec s ON s.file_id = f.file_id LEFT JOIN sl_prof p ON p.file_id = f.file_id
    LEFT JOIN sl_pick k ON k.file_id = f.file_id
),
sl_values AS (
    SELECT r.file_id, r.row_no, r.layout, r.company_id, u.kind, u.source, r.cells[u.p_period + 1] AS pv,
           nullif(regexp_replace(r.cells[r.p_code + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS code,
           list_sum(list_transform(coalesce(r.inc, []), lambda p: coalesce(CASE WHEN regexp_full_match(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)) END, 0))) AS inc_v,
           list_sum(list_transform(coalesce(r.ced, []), lambda p: coalesce(CASE WHEN regexp_full_match(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)) END, 0))) AS ced_v,
           list_sum(list_transform(coalesce(r.fb, []), lambda p: coalesce(CASE WHEN regexp_full_match(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(r.cells[p + 1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)) END, 0))) AS fb_v
    FROM sl_rows r LEFT JOIN sl_rule u ON u.file_id = r.file_id
),
sl_periods AS (
    SELECT *,
           CASE WHEN kind IN ('first', 'date', 'fallback') THEN CAST(date_trunc('month',
                    CASE WHEN regexp_full_match(pv, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                         THEN try_strptime(pv, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                         WHEN regexp_full_match(pv, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(pv, '%d/%m/%Y') END)
                    AS DATE)
                WHEN kind = 'slash' AND regexp_full_match(pv, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[0-9]{4}/[0-9]{1,2}[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
                     AND CAST(regexp_extract(pv, '([0-9]{4})/([0-9]{1,2})', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(regexp_extract(pv, '([0-9]{4})/([0-9]{1,2})', 1) AS INTEGER),
                               CAST(regexp_extract(pv, '([0-9]{4})/([0-9]{1,2})', 2) AS INTEGER), 1)
                WHEN kind = 'number' AND regexp_full_match(pv, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[0-9]+[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
                     AND TRY_CAST(trim(pv) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(2026, CAST(trim(pv) AS INTEGER), 1) END AS period
    FROM sl_values
),
sl_codes AS (SELECT code, arg_min(legal_name, company_id) AS company FROM companies GROUP BY code),
sales AS (
    SELECT p.file_id, CAST(p.row_no AS INTEGER) AS row_no, CAST(CASE WHEN p.layout = 'L1' THEN 2 ELSE 1 END AS INTEGER) AS priority,
           CASE WHEN p.layout = 'L1' THEN k.company ELSE c.legal_name END AS company, p.period,
           CAST(p.inc_v AS DECIMAL(18,4)) AS income,
           CAST(CASE WHEN p.layout = 'L7' AND p.ced_v = 0 THEN p.fb_v ELSE p.ced_v END AS DECIMAL(18,4)) AS ceded
    FROM sl_periods p LEFT JOIN sl_codes k ON k.code = p.code LEFT JOIN companies c ON c.company_id = p.company_id
)
