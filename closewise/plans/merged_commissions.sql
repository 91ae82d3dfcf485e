WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_commissions
done AS (SELECT 1)
SELECT * FROM merged
