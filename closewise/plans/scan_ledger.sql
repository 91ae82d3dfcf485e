WITH
-- with: common_routing
months AS (SELECT * FROM (VALUES ('Ene', 1), ('Feb', 2), ('Mar', 3), ('Abr', 4), ('May', 5), ('Jun', 6),
                                 ('Jul', 7), ('Ago', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dic', 12))
           AS t(abbr, month)),
ledger_files AS (SELECT file_id FROM manifest WHERE pipeline = 'reconcile' AND layout = 'ledger'
                 AND sheet_names IS NOT NULL),
lines AS (
    SELECT l.file_id, l.sheet, l.row_no,
           make_date(2000 + CAST(substr(l.sheet, 5, 2) AS INTEGER), m.month, 1) AS period,
           regexp_replace(l.cells[1], '^\s+|\s+$', '', 'g') AS company,
           regexp_replace(l.cells[2], '^\s+|\s+$', '', 'g') AS account,
           l.cells[3] AS account_name, l.cells[4] AS b4, l.cells[5] AS b5
    FROM landed l JOIN ledger_files f ON f.file_id = l.file_id
    JOIN months m ON m.abbr = substr(l.sheet, 1, 3)
    WHERE regexp_full_match(l.sheet, '(Ene|Feb|Mar|Abr|May|Jun|Jul|Ago|Sep|Oct|Nov|Dic)-[0-9]{2}')
      AND l.row_no >= 1
)
SELECT file_id, sheet, row_no, period, company, account, account_name,
       CASE WHEN regexp_full_match(trim(b4), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b4) AS DECIMAL(18,4)) END
           AS period_balance,
       CASE WHEN regexp_full_match(trim(b5), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b5) AS DECIMAL(18,4)) END
           AS balance_to_date
FROM lines
WHERE coalesce(company, '') <> '' AND coalesce(account, '') <> ''
