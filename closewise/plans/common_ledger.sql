-- Ledger lines of every month sheet (DuckDB); follows common_routing.
lg_months AS (SELECT unnest(['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']) AS abbr,
                     unnest(range(1, 13)) AS month),
lg_raw AS (
    SELECT l.sheet, l.cells[1] AS company, l.cells[2] AS account, l.cells[4] AS bal
    FROM landed l JOIN manifest m ON m.file_id = l.file_id AND m.pipeline = 'reconcile' AND m.layout = 'ledger' AND m.sheet_names IS NOT NULL
    WHERE l.row_no >= 1
),
lg_lines AS (
    SELECT make_date(2000 + CAST(substr(sheet, 5, 2) AS INTEGER), CAST(m.month AS INTEGER), 1) AS period,
           trim(company, E' \t\n\r ') AS company, trim(account, E' \t\n\r ') AS account,
           CASE WHEN regexp_full_match(trim(bal, E' \t\n\r '), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(bal, E' \t\n\r ') AS DECIMAL(18,4)) END AS bal
    FROM lg_raw JOIN lg_months m ON m.abbr = substr(sheet, 1, 3) WHERE regexp_full_match(sheet, '[A-Z][a-z]{2}-[0-9]{2}')
),
lg_kept AS (SELECT *, substr(account, 1, 3) AS class FROM lg_lines
            WHERE company <> '' AND length(account) = 6 AND substr(account, 1, 3) IN ('705', '623') AND bal <> 0)
