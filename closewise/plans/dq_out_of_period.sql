WITH
-- with: common_routing
-- with: common_receipts
-- with: common_dates
counts AS (
    SELECT file_id, count(*) AS total,
           count(*) FILTER (WHERE billed IS NULL OR billed < TIMESTAMP '2026-01-01' OR billed >= TIMESTAMP '2026-03-01') AS n
    FROM dated WHERE p_billing_date IS NOT NULL GROUP BY file_id
)
SELECT file_id, 20 AS rule, 'warning' AS bucket, 'low' AS severity, 'billing_date' AS field, CAST(n AS BIGINT) AS n,
       CAST([] AS VARCHAR[]) AS samples, false AS auto_fixable
FROM counts WHERE n > 0 AND n < total
