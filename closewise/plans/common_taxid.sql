-- Tax-id classes of every receipt (DuckDB); follows common_receipts.
cleaned AS (
    SELECT file_id, row_no, tax_id,
           upper(regexp_replace(tax_id, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.,/-]', '', 'g')) AS s
    FROM receipts
),
parts AS (
    SELECT *, length(s) AS n, substr(s, 1, 1) AS first, substr(s, -1, 1) AS last,
           substr(s, 1, length(s) - 1) AS body,
           TRY_CAST(translate(substr(s, 1, 1), 'XYZ', '012') || substr(s, 2, length(s) - 2) AS BIGINT) AS nie_n,
           TRY_CAST(substr(s, 1, length(s) - 1) AS BIGINT) AS nif_n
    FROM cleaned
),
classed AS (
    SELECT *,
           CASE WHEN tax_id IS NULL OR s = '' THEN 'vacio'
                WHEN n < 8 THEN 'corto'
                WHEN n > 11 THEN 'largo'
                WHEN NOT regexp_full_match(s, '[A-Z0-9]+') THEN 'caracteres_especiales'
                WHEN contains('ABCDEFGHJNPQRSUVW', first) THEN
                     CASE WHEN n = 9 AND regexp_full_match(substr(s, 2, 7), '[0-9]{7}') THEN 'valid' ELSE 'cif_malformado' END
                WHEN first IN ('X', 'Y', 'Z') THEN
                     CASE WHEN regexp_full_match(s, '[XYZ][0-9]+[A-Z]') THEN
                          CASE WHEN last = substr('TRWAGMYFPDXBNJZSQVHLCKE', CAST(nie_n % 23 AS INTEGER) + 1, 1)
                               THEN 'valid' ELSE 'nie_letra_incorrecta' END
                          ELSE 'nie_malformado' END
                WHEN regexp_full_match(s, '[0-9]+[A-Z]') THEN
                     CASE WHEN last = substr('TRWAGMYFPDXBNJZSQVHLCKE', CAST(nif_n % 23 AS INTEGER) + 1, 1)
                          THEN 'valid' ELSE 'letra_incorrecta' END
                WHEN regexp_full_match(s, '[0-9]{8}') THEN 'sin_letra'
                WHEN regexp_full_match(s, '[A-Z].*[A-Z]') THEN 'dos_letras'
                ELSE 'formato_desconocido' END AS class
    FROM parts
),
tax AS (SELECT file_id, row_no, tax_id, class FROM classed)
