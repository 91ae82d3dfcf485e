WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_commissions
amount_cells AS (
    SELECT file_id, row_no, trim(cells[unnest(list_distinct(list_concat(coalesce(inc, []), coalesce(ced, []), coalesce(fb, [])))) + 1],
                                 E' \t\n\r') AS text FROM sl_rows
),
unread AS (
    SELECT file_id, row_no, count(*) AS n FROM amount_cells
    WHERE text <> '' AND NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') GROUP BY ALL
),
fates AS (
    SELECT s.*, coalesce(u.n, 0) AS n_unread,
           CASE WHEN s.company IS NULL THEN 'no_company' WHEN s.period IS NULL THEN 'no_month'
                WHEN s.period NOT IN (DATE '2026-01-01', DATE '2026-02-01') THEN 'other_month'
                WHEN k.file_id IS NULL THEN 'superseded' ELSE 'counted' END AS fate
    FROM sales s LEFT JOIN unread u ON u.file_id = s.file_id AND u.row_no = s.row_no
    LEFT JOIN kept_rows k ON k.file_id = s.file_id AND k.company = s.company AND k.period = s.period
)
SELECT file_id, fate, count(*) AS n_rows, CAST(round(sum(income), 2) AS DECIMAL(18,2)) AS income,
       CAST(round(sum(ceded), 2) AS DECIMAL(18,2)) AS ceded, CAST(sum(n_unread) AS BIGINT) AS n_unread
FROM fates GROUP BY file_id, fate
