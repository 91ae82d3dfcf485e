-- Commission amounts of statement files (DuckDB); follows common_routing.
files AS (
    SELECT m.file_id, c.legal_name AS company FROM manifest m JOIN companies c ON c.company_id = m.company_id
    WHERE m.pipeline = 'reconcile' AND m.layout = 'statement'
),
counted AS (
    SELECT l.file_id, l.line_no, f.company,
           list_transform(list_filter(
               list_transform(regexp_extract_all(l.line_text, '([0-9.,]+)\s*€', 1),
                              lambda r: replace(replace(r, '.', ''), ',', '.')),
               lambda r: regexp_full_match(r, '[0-9]+(\.[0-9]+)?')), lambda r: CAST(r AS DECIMAL(18,2))) AS amounts
    FROM stmt_lines l JOIN files f ON f.file_id = l.file_id
    WHERE contains(upper(l.line_text), 'COMISIONES') AND contains(l.line_text, '€')
),
stops AS (SELECT file_id, min(line_no) AS stop_line FROM counted WHERE len(amounts) >= 2 GROUP BY file_id),
kept AS (
    SELECT c.*, s.stop_line FROM counted c LEFT JOIN stops s ON s.file_id = c.file_id
    WHERE (s.stop_line IS NULL OR c.line_no <= s.stop_line) AND len(c.amounts) >= 1
),
statement_rows AS (
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, company, DATE '2026-01-01' AS period,
       CAST(amounts[1] AS DECIMAL(18,2)) AS income, CAST(0 AS DECIMAL(18,2)) AS ceded, CAST(0 AS BIGINT) AS n_receipts
FROM kept
UNION ALL
SELECT file_id, CAST(line_no AS INTEGER), company, DATE '2026-02-01', CAST(amounts[2] AS DECIMAL(18,2)),
       CAST(0 AS DECIMAL(18,2)), CAST(0 AS BIGINT)
FROM kept WHERE line_no = stop_line
)
