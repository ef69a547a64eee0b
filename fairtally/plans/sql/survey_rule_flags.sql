-- uses: survey_walks
SELECT task_id, phone.bank_id, phone.lead_id, phone.finished_at,
       phone.kept AS mobile_kept, card.kept AS id_card_kept, phone.kept AND card.kept AS cooldown_kept,
       phone.duration_seconds, phone.duration_seconds > 300 AS duration_ok,
       phone.finish_rate, phone.finish_rate > 0.95 AS completion_ok,
       (cooldown_kept AND duration_ok AND completion_ok) IS TRUE AS is_valid
FROM survey_walks phone JOIN survey_walks card USING (task_id)
WHERE phone.walk = 'mobile' AND card.walk = 'id_card'
