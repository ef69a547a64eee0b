-- uses: application_walks
SELECT task_id, phone.bank_id, phone.manager_id, phone.apply_date,
       phone.kept AS mobile_kept, phone.gap_days AS mobile_gap_days,
       card.kept AS id_card_kept, card.gap_days AS id_card_gap_days, phone.kept AND card.kept AS cooldown_kept
FROM application_walks phone JOIN application_walks card USING (task_id)
WHERE phone.walk = 'mobile' AND card.walk = 'id_card' AND phone.apply_date >= DATE '2019-09-20'
