WITH
-- with: common_routing
-- with: common_sales
-- with: common_statements
-- with: common_commissions
months AS (SELECT * FROM (VALUES ('Ene', 1), ('Feb', 2), ('Mar', 3), ('Abr', 4), ('May', 5), ('Jun', 6),
                                 ('Jul', 7), ('Ago', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dic', 12))
           AS t(abbr, month)),
ledger_files AS (SELECT file_id FROM manifest WHERE pipeline = 'reconcile' AND layout = 'ledger'
                 AND sheet_names IS NOT NULL),
ledger_lines AS (
    SELECT make_date(2000 + CAST(substr(l.sheet, 5, 2) AS INTEGER), m.month, 1) AS period,
           regexp_replace(l.cells[1], '^\s+|\s+$', '', 'g') AS company,
           regexp_replace(l.cells[2], '^\s+|\s+$', '', 'g') AS account,
           CASE WHEN regexp_full_match(trim(l.cells[4]), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(l.cells[4]) AS DECIMAL(18,4)) END AS bal
    FROM landed l JOIN ledger_files f ON f.file_id = l.file_id
    JOIN months m ON m.abbr = substr(l.sheet, 1, 3)
    WHERE regexp_full_match(l.sheet, '(Ene|Feb|Mar|Abr|May|Jun|Jul|Ago|Sep|Oct|Nov|Dic)-[0-9]{2}') AND l.row_no >= 1
),
named AS (SELECT * FROM ledger_lines WHERE coalesce(company, '') <> '' AND coalesce(account, '') <> ''
          AND period IN (DATE '2026-01-01', DATE '2026-02-01')),
totals AS (
    SELECT company, period, substr(account, 1, 3) AS cls, sum(bal) AS total FROM named
    WHERE length(account) = 6 AND substr(account, 1, 3) IN ('705', '623') AND bal IS NOT NULL AND bal <> 0
    GROUP BY ALL
),
stats AS (
    SELECT company, period, '705' AS cls, income AS stats FROM merged WHERE period IN (DATE '2026-01-01', DATE '2026-02-01')
    UNION ALL
    SELECT company, period, '623', ceded FROM merged WHERE period IN (DATE '2026-01-01', DATE '2026-02-01')
),
items AS (
    SELECT s.company, s.cls, s.stats,
           CASE WHEN s.cls = '705' THEN abs(coalesce(t.total, 0)) ELSE coalesce(t.total, 0) END AS ledger
    FROM stats s LEFT JOIN totals t ON t.company = s.company AND t.period = s.period AND t.cls = s.cls
),
graded AS (
    SELECT *, stats - ledger AS diff,
           CASE WHEN abs(stats - ledger) < 10 THEN 'match'
                WHEN ledger <> 0 AND abs(stats - ledger) * 100 < 5 * abs(ledger) THEN 'warning'
                ELSE 'mismatch' END AS status
    FROM items WHERE NOT (stats = 0 AND ledger = 0)
)
SELECT CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE status = 'match') AS BIGINT) AS n_match,
       CAST(count(*) FILTER (WHERE status = 'warning') AS BIGINT) AS n_warning,
       CAST(count(*) FILTER (WHERE status = 'mismatch') AS BIGINT) AS n_mismatch,
       CAST(round(CAST(count(*) FILTER (WHERE status = 'match') AS DECIMAL(20,0)) * 100 / greatest(count(*), 1), 1) AS DOUBLE)
           AS pct_matched,
       (SELECT CAST(count(DISTINCT company) AS BIGINT) FROM merged WHERE period IN (DATE '2026-01-01', DATE '2026-02-01'))
           AS n_companies_stats,
       (SELECT CAST(count(DISTINCT company) AS BIGINT) FROM named) AS n_companies_ledger,
       CAST(coalesce(sum(round(stats, 2)) FILTER (WHERE cls = '705'), 0) AS DECIMAL(18,2)) AS stats_705,
       CAST(coalesce(sum(round(ledger, 2)) FILTER (WHERE cls = '705'), 0) AS DECIMAL(18,2)) AS ledger_705,
       CAST(coalesce(sum(abs(round(diff, 2))) FILTER (WHERE cls = '705'), 0) AS DECIMAL(18,2)) AS abs_diff_705
FROM graded
