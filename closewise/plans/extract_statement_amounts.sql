WITH
-- with: common_routing
-- with: common_statements
done AS (SELECT 1)
SELECT * FROM statement_rows
