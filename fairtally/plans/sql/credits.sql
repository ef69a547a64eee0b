-- Every credit to a manager of an active bank, milestones included.
-- uses: active_banks, scored_filings, scored_applications, scored_surveys, qr_milestones
WITH earned (activity, record_id, manager, day, points) AS (
    SELECT 'filing', filing_id, c_user, created_at::DATE, 1::DOUBLE FROM scored_filings
    UNION ALL SELECT 'application', task_id, manager_id::VARCHAR, apply_date, 3 FROM scored_applications
    UNION ALL SELECT 'survey', task_id, lead_id::VARCHAR, finished_at::DATE, 4 FROM scored_surveys
    UNION ALL SELECT kind, task_id, manager_id::VARCHAR, reached_on, 2.5 FROM qr_milestones
)
SELECT activity, record_id, day, points, m.id AS manager_id, m.bank_id, bank.name AS bank_name, m.account,
       m.user_name AS manager_name
FROM earned JOIN managers m ON m.id::VARCHAR = earned.manager JOIN active_banks bank ON bank.id = m.bank_id
