-- Receipt files, their header resolution and raw receipt fields (DuckDB); follows common_routing.
rc_files AS (
    SELECT file_id, sheet, header_row FROM manifest
    WHERE pipeline = 'validate' AND layout = 'receipt' AND status = 'ok'
),
rc_header AS (
    SELECT l.file_id, l.cells FROM landed l
    JOIN rc_files f ON f.file_id = l.file_id AND f.sheet = l.sheet AND l.row_no = f.header_row
),
rc_cells AS (SELECT file_id, unnest(cells) AS cell, unnest(range(len(cells))) AS pos FROM rc_header),
rc_map AS (SELECT DISTINCT ON (field, header_rank) field, header, header_rank FROM column_map
           WHERE layout = 'receipt'),
rc_cand AS (
    SELECT c.file_id, m.field, m.header, m.header_rank, c.pos, CASE WHEN c.cell = m.header THEN 0 ELSE 1 END AS kind
    FROM rc_cells c JOIN rc_map m
      ON lower(regexp_replace(c.cell, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
       = lower(regexp_replace(m.header, '^\s+|\s+$', '', 'g'))
    WHERE c.cell IS NOT NULL
),
rc_per_header AS (SELECT file_id, field, header, header_rank, arg_min(pos, kind * 1000000 + pos) AS pos
                  FROM rc_cand GROUP BY ALL),
rc_chosen AS (SELECT file_id, field, arg_min(pos, header_rank) AS pos FROM rc_per_header GROUP BY ALL),
rc_pos AS (
    SELECT file_id,
           max(pos) FILTER (WHERE field = 'broker') AS p_broker, max(pos) FILTER (WHERE field = 'tax_id') AS p_tax_id,
           max(pos) FILTER (WHERE field = 'policy_no') AS p_policy_no,
           max(pos) FILTER (WHERE field = 'policy_no_internal') AS p_policy_no_internal,
           max(pos) FILTER (WHERE field = 'receipt_no') AS p_receipt_no,
           max(pos) FILTER (WHERE field = 'receipt_no_internal') AS p_receipt_no_internal,
           max(pos) FILTER (WHERE field = 'type') AS p_type, max(pos) FILTER (WHERE field = 'handling') AS p_handling,
           max(pos) FILTER (WHERE field = 'duration') AS p_duration, max(pos) FILTER (WHERE field = 'status') AS p_status,
           max(pos) FILTER (WHERE field = 'billing_date') AS p_billing_date,
           max(pos) FILTER (WHERE field = 'effective_date') AS p_effective_date,
           max(pos) FILTER (WHERE field = 'premium') AS p_premium,
           max(pos) FILTER (WHERE field = 'commission_gross') AS p_commission_gross,
           max(pos) FILTER (WHERE field = 'commission_net') AS p_commission_net,
           max(pos) FILTER (WHERE field = 'commission_extra') AS p_commission_extra,
           max(pos) FILTER (WHERE field = 'commission') AS p_commission,
           max(pos) FILTER (WHERE field = 'cancel_date') AS p_cancel_date,
           max(pos) FILTER (WHERE field = 'product') AS p_product, max(pos) FILTER (WHERE field = 'insurer') AS p_insurer
    FROM rc_chosen GROUP BY file_id
),
rc_rows AS (SELECT file_id, row_no, cells, cell_types FROM data_rows WHERE pipeline = 'validate' AND layout = 'receipt'),
receipts AS (
    SELECT r.file_id, CAST(r.row_no AS INTEGER) AS row_no,
           r.cells[p.p_broker + 1] AS broker, r.cells[p.p_tax_id + 1] AS tax_id,
           r.cells[p.p_policy_no + 1] AS policy_no, r.cells[p.p_policy_no_internal + 1] AS policy_no_internal,
           r.cells[p.p_receipt_no + 1] AS receipt_no, r.cells[p.p_receipt_no_internal + 1] AS receipt_no_internal,
           r.cells[p.p_type + 1] AS type, r.cells[p.p_handling + 1] AS handling,
           r.cells[p.p_duration + 1] AS duration, r.cells[p.p_status + 1] AS status,
           r.cells[p.p_billing_date + 1] AS billing_date, r.cells[p.p_effective_date + 1] AS effective_date,
           r.cells[p.p_premium + 1] AS premium, r.cells[p.p_commission_gross + 1] AS commission_gross,
           r.cells[p.p_commission_net + 1] AS commission_net, r.cells[p.p_commission_extra + 1] AS commission_extra,
           r.cells[p.p_commission + 1] AS commission, r.cells[p.p_cancel_date + 1] AS cancel_date,
           r.cells[p.p_product + 1] AS product, r.cells[p.p_insurer + 1] AS insurer
    FROM rc_rows r LEFT JOIN rc_pos p ON p.file_id = r.file_id
)
