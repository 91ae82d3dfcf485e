-- Per-file commissions, precedence and merge (DuckDB); follows common_sales and common_statements.
commissions AS (
    SELECT file_id, CAST(min(priority) AS INTEGER) AS priority, company, period,
           CAST(round(sum(income), 2) AS DECIMAL(18,2)) AS income, CAST(round(sum(ceded), 2) AS DECIMAL(18,2)) AS ceded,
           CAST(sum(n) AS BIGINT) AS n_receipts
    FROM (SELECT file_id, priority, company, period, income, ceded, 1 AS n FROM sales
          WHERE company IS NOT NULL AND period IS NOT NULL
          UNION ALL
          SELECT file_id, 1, company, period, income, ceded, 0 FROM statement_rows)
    GROUP BY file_id, company, period
),
kept_rows AS (
    SELECT * FROM commissions c WHERE priority <> 2 OR NOT EXISTS (
        SELECT 1 FROM commissions i WHERE i.priority = 1 AND i.company = c.company AND i.period = c.period)
),
merged AS (
    SELECT company, period, CAST(sum(income) AS DECIMAL(18,2)) AS income, CAST(sum(ceded) AS DECIMAL(18,2)) AS ceded,
           CAST(sum(n_receipts) AS BIGINT) AS n_receipts, count(*) AS n_files
    FROM kept_rows GROUP BY company, period
)
