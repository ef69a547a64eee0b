WITH checks (table_name, column_name, pointing, known) AS (
    SELECT 'loan_tasks', 'bank_id', list(bank_id::VARCHAR), (SELECT list(id::VARCHAR) FROM banks) FROM loan_tasks
    UNION ALL SELECT 'applicants', 'bank_id', list(bank_id), (SELECT list(id) FROM banks) FROM applicants
    UNION ALL SELECT 'managers', 'bank_id', list(bank_id), (SELECT list(id) FROM banks) FROM managers
    UNION ALL SELECT 'filings', 'bank_id', list(bank_id), (SELECT list(id) FROM banks) FROM filings
    UNION ALL SELECT 'loan_tasks', 'user_id', list(user_id), (SELECT list(id) FROM managers) FROM loan_tasks
    UNION ALL SELECT 'loan_tasks', 'a_user_id', list(a_user_id), (SELECT list(id) FROM managers) FROM loan_tasks
    UNION ALL SELECT 'qr_codes', 'user_id', list(user_id), (SELECT list(id) FROM managers) FROM qr_codes
    UNION ALL SELECT 'filings', 'c_user', list(c_user), (SELECT list(id) FROM managers) FROM filings
    UNION ALL SELECT 'roster', 'manager_id', list(manager_id), (SELECT list(id) FROM managers) FROM roster
    UNION ALL SELECT 'loan_tasks', 'qrcode', list(qrcode), (SELECT list(id) FROM qr_codes) FROM loan_tasks
    UNION ALL SELECT 'loan_tasks', 'customer_id', list(customer_id), (SELECT list(id) FROM applicants) FROM loan_tasks
    UNION ALL SELECT 'loan_tasks', 'bank_pro_id', list(bank_pro_id), (SELECT list(id) FROM loan_products)
              FROM loan_tasks
    UNION ALL SELECT 'loan_tasks', 'version_id', list(version_id), (SELECT list(version_id) FROM survey_questions)
              FROM loan_tasks
    UNION ALL SELECT 'exemptions', 'task_id', list(task_id), (SELECT list(id) FROM loan_tasks) FROM exemptions
    UNION ALL SELECT 'survey_answers', 'research_id', list(research_id),
                     (SELECT list(research_apply_id) FROM loan_tasks) FROM survey_answers
    UNION ALL SELECT 'photo_answers', 'research_id', list(research_id),
                     (SELECT list(research_apply_id) FROM loan_tasks) FROM photo_answers
), dangling AS (
    FROM (SELECT table_name, column_name, unnest(pointing) AS value FROM checks)
    ANTI JOIN (SELECT table_name, column_name, unnest(known) AS value FROM checks)
    USING (table_name, column_name, value)
), sizes AS (
    SELECT table_name, column_name, coalesce(len(pointing), 0) AS n_rows,
           coalesce(len(pointing) - list_count(pointing), 0) AS n_null
    FROM checks
)
SELECT sizes.*, count(value) AS n_dangling, count(DISTINCT value) AS n_dangling_values
FROM sizes LEFT JOIN dangling USING (table_name, column_name)
GROUP BY ALL
