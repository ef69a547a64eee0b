-- uses: timed_filings
WITH dated (table_name, day, id) AS (
    SELECT 'loan_tasks', loan_apply_time::DATE, id FROM loan_tasks
    UNION ALL SELECT 'filings', created_at::DATE, id FROM timed_filings
)
SELECT table_name, day, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM dated
GROUP BY table_name, day
