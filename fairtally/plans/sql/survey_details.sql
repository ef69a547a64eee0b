-- The valid surveys of all periods.
-- uses: scored_surveys, task_descriptions
SELECT s.task_id, shown.bank_name, shown.customer_name, shown.id_card, shown.mobile, t.loan_apply_id,
       shown.product_name, shown.task_manager AS marketing_manager, shown.lead_manager, s.finish_rate,
       s.duration_seconds / 60 AS duration_minutes, s.finished_at, t.status
FROM scored_surveys s
JOIN task_descriptions t ON t.task_id = s.task_id
LEFT JOIN task_descriptions shown
       ON shown.task_id = s.task_id AND shown.research_status IN (4, 5) AND NOT contains(shown.bank_name, '已废弃')
