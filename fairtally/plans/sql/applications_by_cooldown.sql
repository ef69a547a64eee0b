-- The applications that earn points under each of several cooldown lengths.
-- uses: eligible_tasks
WITH RECURSIVE entrants AS (
    SELECT *, applied_at::DATE AS apply_date, unnest([30, 60, 90, 100, 120, 180]) AS cooldown_days
    FROM eligible_tasks WHERE manager_id IS NOT NULL AND mobile IS NOT NULL
), by_phone AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY cooldown_days, bank_id, mobile ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_phone kept JOIN entrants e USING (cooldown_days, bank_id, mobile)
    WHERE e.apply_date - kept.apply_date >= cooldown_days
    QUALIFY row_number() OVER (PARTITION BY cooldown_days, kept.task_id ORDER BY e.applied_at, e.task_id) = 1
), by_card AS (
    SELECT * FROM by_phone WHERE id_card IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cooldown_days, bank_id, id_card ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_card kept JOIN by_phone e USING (cooldown_days, bank_id, id_card)
    WHERE e.apply_date - kept.apply_date >= cooldown_days
    QUALIFY row_number() OVER (PARTITION BY cooldown_days, kept.task_id ORDER BY e.applied_at, e.task_id) = 1
)
SELECT * FROM by_card WHERE apply_date >= DATE '2019-09-20'
