-- uses: applications_by_cooldown
SELECT task_id, bank_id, manager_id, qr_id, applied_at, apply_date
FROM applications_by_cooldown WHERE cooldown_days = 100
