-- uses: application_cooldown_flags, task_descriptions
SELECT task_id, bank_name, registered_name AS customer_name, id_card, mobile, marketing_manager, lead_manager,
       origin, qr_name, qr_label, CASE WHEN NOT contains(bank_name, '已废弃') THEN product_name END AS product_name,
       v.apply_date, state, CASE WHEN NOT contains(bank_name, '已废弃') THEN rec_amount END AS rec_amount,
       qr_id, cooldown_kept
FROM application_cooldown_flags v JOIN task_descriptions USING (task_id)
WHERE v.apply_date BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
