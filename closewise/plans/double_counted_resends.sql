WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_commissions
-- with: common_contents
done AS (SELECT 1)
SELECT k.file_id, r.original_file_id, k.company, k.period, k.income, k.ceded, k.n_receipts
FROM kept_rows k JOIN ranked r ON r.file_id = k.file_id WHERE r.file_id <> r.original_file_id
