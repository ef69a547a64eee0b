-- Everything that reports show about a task.
-- uses: decode_contacts
SELECT t.id AS task_id, t.bank_id, bank.name AS bank_name, t.customer_name, contact.id_card, contact.mobile,
       applicant.id_card AS stored_id_card, applicant.mobile AS stored_mobile,
       (SELECT min(name) FROM applicants twin
        WHERE twin.bank_id = t.bank_id AND twin.id_card = applicant.id_card AND twin.mobile = applicant.mobile
       ) AS registered_name,
       CASE WHEN t.qrcode IS NULL THEN t.user_id ELSE code.user_id END AS manager_id,
       CASE WHEN t.qrcode IS NULL THEN own.user_name ELSE code_owner.user_name END AS marketing_manager,
       own.user_name AS task_manager, leader.user_name AS lead_manager,
       CASE WHEN t.qrcode IS NULL THEN 'APP' ELSE '二维码' END AS origin, t.qrcode AS qr_id, code.name AS qr_name,
       CASE WHEN code.label BETWEEN 0 AND 5 THEN ['其他', '个人', '商家', '银行资料', '渠道', '老客户'][code.label + 1]
            ELSE code.label::VARCHAR END AS qr_label,
       product.name AS product_name, t.loan_apply_id, date_trunc('second', t.loan_apply_time) AS applied_at,
       t.loan_apply_time::DATE AS apply_date, t.m_state AS state, t.rec_amount, t.research_status,
       CASE t.research_status WHEN 4 THEN '调查完成' WHEN 5 THEN '调查拒绝'
            ELSE t.research_status::VARCHAR END AS status
FROM loan_tasks t
LEFT JOIN banks bank ON bank.id = t.bank_id
LEFT JOIN applicants applicant ON applicant.id = t.customer_id
LEFT JOIN decode_contacts contact ON contact.applicant_id = t.customer_id
LEFT JOIN qr_codes code ON code.id = t.qrcode
LEFT JOIN loan_products product ON product.id = t.bank_pro_id
LEFT JOIN managers own ON own.id = t.user_id
LEFT JOIN managers code_owner ON code_owner.id = code.user_id
LEFT JOIN managers leader ON leader.id = t.a_user_id
