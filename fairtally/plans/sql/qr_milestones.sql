-- uses: scored_applications
SELECT a.qr_id, year(apply_date)::INT AS apply_year, month(apply_date)::INT AS apply_month,
       CASE code.label WHEN 4 THEN 'channel' ELSE 'referral' END AS kind,
       code.user_id AS manager_id, a.task_id, t.loan_apply_id, apply_date AS reached_on
FROM scored_applications a
JOIN qr_codes code ON code.id = a.qr_id AND code.label IN (4, 5) AND code.c_time >= DATE '2019-09-20'
JOIN loan_tasks t ON t.id = a.task_id
QUALIFY row_number() OVER (PARTITION BY a.qr_id, apply_year, apply_month ORDER BY applied_at, task_id)
        = CASE code.label WHEN 4 THEN 2 ELSE 3 END
