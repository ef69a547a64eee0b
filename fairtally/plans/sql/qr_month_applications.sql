-- uses: qr_month_report, application_details
SELECT bank_name, qr_id, apply_year, apply_month, m.qr_name, m.qr_label, qualified, task_id, customer_name,
       id_card, mobile, marketing_manager, lead_manager, origin, product_name, apply_date, state, rec_amount
FROM qr_month_report m LEFT JOIN application_details USING (bank_name, qr_id, apply_year, apply_month)
