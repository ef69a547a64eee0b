-- uses: decoded_text, eligible_tasks, scored_filings
WITH tasks AS (
    SELECT e.*, d.plain FROM eligible_tasks e JOIN decoded_text d ON d.stored = e.mobile AND d.plain <> ''
)
SELECT s.filing_id, s.c_user, t.task_id, (t.applied_at::DATE - s.created_at::DATE)::INT AS days_to_apply,
       CASE WHEN t.task_id IS NOT NULL THEN (s.c_user = t.manager_id::VARCHAR) IS TRUE END AS same_manager
FROM scored_filings s
JOIN filings f ON f.id = s.filing_id
JOIN decoded_text d ON d.stored = s.phone
LEFT JOIN tasks t ON t.plain = d.readable AND t.bank_id::VARCHAR = f.bank_id AND t.applied_at >= s.created_at
QUALIFY row_number() OVER (PARTITION BY s.filing_id ORDER BY t.applied_at, t.task_id) = 1
