-- Parsed billing and cancellation dates of every receipt (DuckDB); follows common_receipts.
dated AS (
    SELECT r.*, p.p_billing_date, p.p_cancel_date,
           CASE WHEN regexp_full_match(r.billing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN try_strptime(r.billing_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                WHEN regexp_full_match(r.billing_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(r.billing_date, '%d/%m/%Y') END AS billed,
           CASE WHEN regexp_full_match(r.cancel_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN try_strptime(r.cancel_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                WHEN regexp_full_match(r.cancel_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(r.cancel_date, '%d/%m/%Y') END AS cancelled
    FROM receipts r LEFT JOIN rc_pos p ON p.file_id = r.file_id
)
