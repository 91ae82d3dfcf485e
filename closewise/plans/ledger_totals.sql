WITH
-- with: common_routing
months AS (SELECT * FROM (VALUES ('Ene', 1), ('Feb', 2), ('Mar', 3), ('Abr', 4), ('May', 5), ('Jun', 6),
                                 ('Jul', 7), ('Ago', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dic', 12))
           AS t(abbr, month)),
ledger_files AS (SELECT file_id FROM manifest WHERE pipeline = 'reconcile' AND layout = 'ledger'
                 AND sheet_names IS NOT NULL),
lines AS (
    SELECT make_date(2000 + CAST(substr(l.sheet, 5, 2) AS INTEGER), m.month, 1) AS period,
           regexp_replace(l.cells[1], '^\s+|\s+$', '', 'g') AS company,
           regexp_replace(l.cells[2], '^\s+|\s+$', '', 'g') AS account,
           CASE WHEN regexp_full_match(trim(l.cells[4]), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(l.cells[4]) AS DECIMAL(18,4)) END AS bal
    FROM landed l JOIN ledger_files f ON f.file_id = l.file_id
    JOIN months m ON m.abbr = substr(l.sheet, 1, 3)
    WHERE regexp_full_match(l.sheet, '(Ene|Feb|Mar|Abr|May|Jun|Jul|Ago|Sep|Oct|Nov|Dic)-[0-9]{2}')
      AND l.row_no >= 1
),
kept AS (
    SELECT * FROM lines
    WHERE coalesce(company, '') <> '' AND length(account) = 6 AND substr(account, 1, 3) IN ('705', '623')
      AND bal IS NOT NULL AND bal <> 0
),
per_account AS (SELECT company, period, account, sum(bal) AS amount, count(*) AS n FROM kept
                GROUP BY company, period, account)
SELECT company, period, substr(account, 1, 3) AS account_class, CAST(sum(amount) AS DECIMAL(18,4)) AS total,
       map_from_entries(list(struct_pack(k := account, v := CAST(amount AS DECIMAL(18,4))) ORDER BY account))
           AS detail,
       CAST(sum(n) AS BIGINT) AS n_lines
FROM per_account GROUP BY company, period, substr(account, 1, 3)
