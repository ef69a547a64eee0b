-- The campaign's finished surveys with their duration and finish rate.
-- uses: eligible_tasks, survey_completion
SELECT e.task_id, e.bank_id, e.lead_id, e.mobile, e.id_card, e.finished_at,
       date_diff('second', e.started_at, e.finished_at) AS duration_seconds, c.finish_rate
FROM eligible_tasks e
JOIN loan_tasks t ON t.id = e.task_id
LEFT JOIN survey_completion c USING (research_apply_id)
WHERE e.started_at >= DATE '2019-09-20' AND e.finished_at IS NOT NULL
