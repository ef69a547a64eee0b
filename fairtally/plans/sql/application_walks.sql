-- Each application's verdict in the phone walk and in the ID card walk, judged independently.
-- uses: eligible_tasks
WITH RECURSIVE entrants AS (
    UNPIVOT (SELECT task_id, bank_id, manager_id, mobile, id_card, applied_at, applied_at::DATE AS apply_date
             FROM eligible_tasks WHERE manager_id IS NOT NULL AND mobile IS NOT NULL)
    ON mobile, id_card INTO NAME walk VALUE contact
), kept AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY walk, bank_id, contact ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM kept JOIN entrants e USING (walk, bank_id, contact)
    WHERE e.apply_date - kept.apply_date >= 100
    QUALIFY row_number() OVER (PARTITION BY walk, kept.task_id ORDER BY e.applied_at, e.task_id) = 1
)
SELECT e.*, bool_or(k.task_id = e.task_id) AS kept,
       min(e.apply_date - k.apply_date) FILTER ((k.applied_at, k.task_id) < (e.applied_at, e.task_id))::INT AS gap_days
FROM entrants e JOIN kept k USING (walk, bank_id, contact)
GROUP BY ALL
