-- uses: timed_filings
WITH cells (table_name, column_name, stored) AS (
    SELECT 'filings', unnest(['bank_id', 'c_user', 'mobile_phone', 'extentive52']),
           unnest([bank_id, c_user, mobile_phone, extentive52])
    FROM filings
    UNION ALL SELECT 'applicants', unnest(['id_card', 'mobile']), unnest([id_card, mobile]) FROM applicants
    UNION ALL SELECT 'roster', unnest(['bank_id', 'manager_id']), unnest([bank_id, manager_id]) FROM roster
), packed AS (
    SELECT *, regexp_replace(stored, '[ \t\r\n]', '', 'g') AS packed FROM cells
), judged AS (
    SELECT table_name, column_name, stored,
           CASE WHEN column_name IN ('bank_id', 'c_user', 'manager_id') THEN regexp_full_match(stored, '-?[0-9]{1,18}')
                WHEN table_name = 'filings' AND starts_with(stored, '1') THEN true
                WHEN regexp_full_match(packed, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN try(decode(from_base64(packed))) IS NOT NULL END IS TRUE AS readable
    FROM packed
    UNION ALL SELECT 'filings', 'c_date', c_date, created_at IS NOT NULL FROM timed_filings
), text_columns (table_name, column_name) AS (
    SELECT 'filings', unnest(['c_date', 'bank_id', 'c_user', 'mobile_phone', 'extentive52'])
    UNION ALL SELECT 'applicants', unnest(['id_card', 'mobile'])
    UNION ALL SELECT 'roster', unnest(['bank_id', 'manager_id'])
)
SELECT table_name, column_name, count(readable) AS n_rows, count(readable) - count(stored) AS n_null,
       count(stored) FILTER (NOT readable) AS n_lost, count(stored) FILTER (readable) AS n_read
FROM text_columns LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
