WITH
-- with: common_routing
-- with: common_receipts
-- with: common_dates
counts AS (SELECT file_id, count(*) FILTER (WHERE cancelled < billed) AS n FROM dated
           WHERE p_billing_date IS NOT NULL AND p_cancel_date IS NOT NULL GROUP BY file_id)
SELECT file_id, 18 AS rule, 'error' AS bucket, 'medium' AS severity, 'cancel_date' AS field, CAST(n AS BIGINT) AS n,
       CAST([] AS VARCHAR[]) AS samples, false AS auto_fixable
FROM counts WHERE n > 0
