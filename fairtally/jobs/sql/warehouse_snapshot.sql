WITH filled AS (
    SELECT 'loan_tasks' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM loan_tasks
    UNION ALL BY NAME SELECT 'filings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM filings
    UNION ALL BY NAME SELECT 'applicants' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM applicants
    UNION ALL BY NAME SELECT 'survey_answers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM survey_answers
    UNION ALL BY NAME SELECT 'photo_answers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM photo_answers
    UNION ALL BY NAME SELECT 'exemptions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM exemptions
    UNION ALL BY NAME SELECT 'survey_questions' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
                      FROM survey_questions
    UNION ALL BY NAME SELECT 'managers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM managers
    UNION ALL BY NAME SELECT 'roster' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM roster
    UNION ALL BY NAME SELECT 'qr_codes' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM qr_codes
    UNION ALL BY NAME SELECT 'banks' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM banks
    UNION ALL BY NAME SELECT 'loan_products' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM loan_products
)
SELECT DATE '2019-12-22' AS snapshot_date, table_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
