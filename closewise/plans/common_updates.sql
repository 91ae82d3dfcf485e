-- Ledger balances booked after the export (DuckDB); follows common_ledger.
later AS (
    SELECT make_date(2000 + CAST(substr(sheet, 5, 2) AS INTEGER), CAST(m.month AS INTEGER), 1) AS period,
           trim(company, E' \t\n\r ') AS company, trim(account, E' \t\n\r ') AS account,
           TRY_CAST(CASE WHEN regexp_full_match(trim(period_balance, E' \t\n\r '), '-?[0-9]+(\.[0-9]+)?')
                         THEN trim(period_balance, E' \t\n\r ') END AS DECIMAL(18,4)) AS bal
    FROM ledger_updates JOIN lg_months m ON m.abbr = substr(sheet, 1, 3)
)
