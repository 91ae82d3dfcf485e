WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_ledger
-- with: common_updates
booked AS (
    SELECT company, period, account, bal FROM lg_kept
    UNION ALL
    SELECT company, period, account, bal FROM later
    WHERE company <> '' AND length(account) = 6 AND substr(account, 1, 3) IN ('705', '623') AND bal <> 0
),
accounts AS (SELECT company, period, account, sum(bal) AS bal FROM booked GROUP BY ALL),
totals AS (
    SELECT company, period, substr(account, 1, 3) AS class, sum(bal) AS total,
           map_from_entries(list(struct_pack(k := account, v := CAST(round(bal, 2) AS DECIMAL(18,2))) ORDER BY account)) AS detail
    FROM accounts GROUP BY ALL
),
figures AS (
    SELECT company, period, sum(income) AS income FROM statement_rows
    WHERE company NOT IN (SELECT company FROM sales WHERE priority = 1 AND company IS NOT NULL AND period IS NOT NULL)
    GROUP BY ALL
),
sides AS (
    SELECT f.company, f.period, c.class, CASE WHEN c.class = '705' THEN f.income ELSE 0 END AS stats,
           coalesce(CASE WHEN c.class = '705' THEN abs(t.total) ELSE t.total END, 0) AS ledger,
           coalesce(t.detail, MAP {}) AS detail
    FROM figures f CROSS JOIN (VALUES ('705'), ('623')) AS c(class)
    LEFT JOIN totals t ON t.company = f.company AND t.period = f.period AND t.class = c.class
),
shares AS (SELECT *, stats - ledger AS diff, abs(stats - ledger) * 100 AS part, abs(ledger) AS size FROM sides
           WHERE stats <> 0 OR ledger <> 0)
SELECT company, period, class AS account_class, CAST(stats AS DECIMAL(18,2)) AS stats,
       CAST(round(ledger, 2) AS DECIMAL(18,2)) AS ledger, CAST(round(diff, 2) AS DECIMAL(18,2)) AS diff,
       CASE WHEN ledger = 0 THEN 100.0 ELSE round(CAST(diff AS DOUBLE) / CAST(ledger AS DOUBLE) * 100, 1) END AS pct,
       CASE WHEN abs(diff) < 10 THEN 'match' WHEN part < 5 * size THEN 'warning' ELSE 'mismatch' END AS status,
       CASE WHEN abs(diff) < 10 THEN 'ok' WHEN part < 5 * size THEN 'low' WHEN part < 20 * size THEN 'medium'
            ELSE 'high' END AS severity,
       CASE WHEN abs(diff) < 10 THEN 'matched' WHEN ledger = 0 AND stats > 0 THEN 'no_ledger'
            WHEN stats = 0 AND ledger > 0 THEN 'no_statistics' WHEN part < 5 * size THEN 'small'
            WHEN part < 20 * size THEN 'moderate' ELSE 'large' END AS reason, detail
FROM shares
