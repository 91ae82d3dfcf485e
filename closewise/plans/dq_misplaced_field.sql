WITH
-- with: common_routing
-- with: common_receipts
vals AS (
    SELECT r.file_id, r.duration, regexp_replace(r.duration, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM receipts r JOIN rc_pos p ON p.file_id = r.file_id WHERE p.p_duration IS NOT NULL
),
flags AS (
    SELECT file_id, count(*) AS n_rows, count(duration) AS n_dur,
           bool_and(regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS INTEGER) IN (1, 2, 3, 4, 6, 11, 12))
               FILTER (WHERE duration IS NOT NULL) AS all_ok,
           list(DISTINCT TRY_CAST(t AS INTEGER) ORDER BY TRY_CAST(t AS INTEGER))
               FILTER (WHERE duration IS NOT NULL) AS ints
    FROM vals GROUP BY file_id
)
SELECT file_id, 6 AS rule, 'error' AS bucket, 'high' AS severity, 'duration' AS field, CAST(n_rows AS BIGINT) AS n,
       list_transform(ints, lambda i: CAST(i AS VARCHAR)) AS samples, true AS auto_fixable
FROM flags WHERE n_dur > 0 AND all_ok AND n_rows > 0
