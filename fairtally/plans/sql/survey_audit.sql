-- uses: survey_rule_flags, task_descriptions
SELECT task_id, bank_name, registered_name AS customer_name, id_card, mobile, loan_apply_id,
       CASE WHEN NOT contains(bank_name, '已废弃') AND apply_date >= DATE '2019-09-20' THEN product_name END
           AS product_name,
       marketing_manager, lead_manager, finish_rate, duration_seconds / 60 AS duration_minutes, finished_at, status,
       cooldown_kept, duration_ok, completion_ok, is_valid
FROM survey_rule_flags JOIN task_descriptions USING (task_id)
WHERE finished_at::DATE BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
