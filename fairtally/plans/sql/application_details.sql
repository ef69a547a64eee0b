-- The valid applications of all periods.
-- uses: active_banks, task_descriptions
WITH RECURSIVE entrants AS (
    FROM task_descriptions
    WHERE state = 5 AND apply_date >= DATE '2019-09-01' AND bank_id IN (SELECT id FROM active_banks)
      AND manager_id IS NOT NULL AND stored_mobile IS NOT NULL
), by_phone AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY bank_id, stored_mobile ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_phone kept JOIN entrants e USING (bank_id, stored_mobile)
    WHERE e.apply_date - kept.apply_date >= 100
    QUALIFY row_number() OVER (PARTITION BY kept.task_id ORDER BY e.applied_at, e.task_id) = 1
), by_card AS (
    SELECT * FROM by_phone WHERE stored_id_card IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_id, stored_id_card ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_card kept JOIN by_phone e USING (bank_id, stored_id_card)
    WHERE e.apply_date - kept.apply_date >= 100
    QUALIFY row_number() OVER (PARTITION BY kept.task_id ORDER BY e.applied_at, e.task_id) = 1
)
SELECT task_id, bank_name, customer_name, id_card, mobile, marketing_manager, lead_manager, origin, qr_name, qr_label,
       product_name, apply_date, state, rec_amount, qr_id,
       year(apply_date)::INT AS apply_year, month(apply_date)::INT AS apply_month
FROM by_card WHERE apply_date >= DATE '2019-09-20'
