SELECT t.id AS task_id, t.bank_id, bank.name AS bank_name,
       CASE WHEN t.qrcode IS NULL THEN t.user_id ELSE code.user_id END AS manager_id,
       t.a_user_id AS lead_id, t.qrcode AS qr_id, applicant.mobile, applicant.id_card,
       date_trunc('second', t.loan_apply_time) AS applied_at,
       date_trunc('second', t.research_apply_time) AS started_at,
       date_trunc('second', t.research_over_time) AS finished_at
FROM loan_tasks t
JOIN banks bank ON bank.id = t.bank_id AND contains(bank.name, '村镇银行')
JOIN applicants applicant ON applicant.id = t.customer_id AND NOT contains(applicant.name, '测试')
LEFT JOIN qr_codes code ON code.id = t.qrcode
WHERE t.m_state = 5 AND t.loan_apply_time >= DATE '2019-09-01' AND t.bank_id <> -9999
