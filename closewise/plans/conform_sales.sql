WITH
-- with: common_routing
-- with: common_sales
done AS (SELECT 1)
SELECT * FROM sales WHERE company IS NOT NULL AND period IS NOT NULL
