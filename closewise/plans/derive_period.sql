WITH
-- with: common_routing
-- with: common_sales
done AS (SELECT 1)
SELECT file_id, CAST(row_no AS INTEGER) AS row_no, source, period FROM sl_periods
