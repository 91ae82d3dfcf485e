WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_commissions
-- with: common_ledger
sides AS (
    SELECT company, '705' AS class, period, income AS stats, 0 AS ledger FROM merged
    UNION ALL SELECT company, '623', period, ceded, 0 FROM merged
    UNION ALL SELECT company, class, period, 0, CASE WHEN class = '705' THEN abs(sum(bal)) ELSE sum(bal) END
    FROM lg_kept WHERE company IN (SELECT company FROM merged) GROUP BY company, class, period
),
months AS (SELECT company, class, period, sum(stats) AS stats, sum(ledger) AS ledger FROM sides GROUP BY ALL
           HAVING sum(stats) <> 0 OR sum(ledger) <> 0),
carried AS (
    SELECT a.*, (SELECT coalesce(sum(b.stats - b.ledger), 0) FROM months b
                 WHERE b.company = a.company AND b.class = a.class AND b.period < a.period) AS opening
    FROM months a
),
states AS (SELECT *, opening + stats - ledger AS closing,
                  CASE WHEN abs(opening + stats - ledger) >= 10 THEN 'open' WHEN abs(opening) >= 10 THEN 'cleared'
                       ELSE 'even' END AS state FROM carried)
SELECT company, class AS account_class, period, CAST(round(stats, 2) AS DECIMAL(18,2)) AS stats,
       CAST(round(ledger, 2) AS DECIMAL(18,2)) AS ledger, CAST(round(opening, 2) AS DECIMAL(18,2)) AS opening,
       CAST(round(stats - ledger, 2) AS DECIMAL(18,2)) AS diff, CAST(round(closing, 2) AS DECIMAL(18,2)) AS closing, state,
       CASE WHEN state = 'open' THEN (
           SELECT min(b.period) FROM states b WHERE b.company = s.company AND b.class = s.class AND b.period <= s.period
           AND b.period > coalesce((SELECT max(c.period) FROM states c WHERE c.company = s.company AND c.class = s.class
                                    AND c.period < s.period AND c.state <> 'open'), DATE '0001-01-01')) END AS open_since
FROM states s
