WITH
-- with: common_routing
-- with: common_receipts
snaps AS (
    SELECT m.company_id, make_date(CAST(regexp_extract(upper(i.file_name), 'ACUMULADO_([0-9]{4})([0-9]{2})', 1) AS INTEGER),
                                   CAST(regexp_extract(upper(i.file_name), 'ACUMULADO_([0-9]{4})([0-9]{2})', 2) AS INTEGER), 1) AS period,
           arg_max(m.file_id, (i.uploaded_at, m.file_id)) AS file_id
    FROM manifest m JOIN inbox_files i ON i.file_id = m.file_id
    WHERE m.pipeline = 'validate' AND m.status = 'ok' AND m.company_id IS NOT NULL
      AND regexp_matches(upper(i.file_name), 'ACUMULADO_[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY 1, 2
),
pairs AS (SELECT * FROM (SELECT *, lag(file_id) OVER (PARTITION BY company_id ORDER BY period) AS prev FROM snaps)
          WHERE prev IS NOT NULL),
typed AS (
    SELECT file_id, trim(policy_no, E' \t\n\r ') AS policy_no, trim(receipt_no, E' \t\n\r ') AS receipt_no,
           trim(billing_date, E' \t\n\r ') AS billing_date,
           CASE WHEN regexp_full_match(trim(premium, E' \t\n\r '), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(premium, E' \t\n\r ') AS DECIMAL(18,4)) ELSE 0 END AS premium
    FROM receipts
),
counted AS (
    SELECT p.company_id, p.period, t.policy_no, t.receipt_no, t.billing_date,
           count(*) FILTER (WHERE t.file_id = p.prev) AS n_prev, count(*) FILTER (WHERE t.file_id = p.file_id) AS n,
           coalesce(sum(t.premium) FILTER (WHERE t.file_id = p.prev), 0) AS premium_prev,
           coalesce(sum(t.premium) FILTER (WHERE t.file_id = p.file_id), 0) AS premium
    FROM pairs p JOIN typed t ON t.file_id IN (p.prev, p.file_id) GROUP BY ALL
)
SELECT company_id, period, policy_no, receipt_no, billing_date,
       CASE WHEN n = 0 THEN 'removed' WHEN n_prev = 0 THEN 'added' ELSE 'changed' END AS change, n_prev, n,
       CAST(round(premium_prev, 2) AS DECIMAL(18,2)) AS premium_prev, CAST(round(premium, 2) AS DECIMAL(18,2)) AS premium
FROM counted WHERE n <> n_prev OR premium <> premium_prev
